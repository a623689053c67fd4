"""The account report: each account's last reconciled date and its lag behind the latest bank statement.

The dates are the same as those from chaining ``compare_balances``, ``matched_days`` and ``last_reconciled_date``.
Here they are computed in a single aggregation of the bank rows, without producing a row per comparison.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    exists,
    greatest,
    isnotnull,
    lit,
    when,
)

from tieout.functions.dates import days_between
from tieout.functions.day_sets import contains_day, union_days
from tieout.functions.money import is_within_tolerance, zero_if_null
from tieout.functions.text import contains_ignore_case
from tieout.operators.accounts import reportable_names
from tieout.operators.bank import bank_activity, aggregate_by_balance, unfold_days
from tieout.operators.comparison import join_timeline, difference
from tieout.operators.ledger import (
    balance_as_of,
    last_change_date,
    ledger_timeline,
    timeline_days,
)
from tieout.operators.skew import join_summary
from tieout.rules import Rules
from tieout.sources.books import Books


def latest_day(condition: Column) -> Column:
    """Return an aggregate expression for the latest ``day`` among the rows that meet a condition."""
    return F.max(when(condition, col("day")))


def summarize_accounts(
    balances_df: DataFrame,
    accounts_df: DataFrame,
    timeline_df: DataFrame,
    rules: Rules,
    *measures: Column
) -> DataFrame:
    """Return one row per account number with a statement: its timeline, ``last_statement_date`` and ``reported_days``.

    ``balances_df`` comes from :func:`aggregate_by_balance`. ``measures`` are :func:`latest_day` aggregates, whose
    conditions can use ``bank_balance``, ``ledger_balance`` and ``difference``. Accounts with a null number are
    grouped into one row, for which ``difference`` is always null.
    """
    # While both balances are constant, only the last reported day can be the latest to meet a condition.
    first_reported = col("first_reported")
    last_reported = col("last_reported")
    changed_on = (
        greatest(last_change_date(), "current_from")
        if "current_from" in timeline_df.columns
        else last_change_date()
    )
    first_candidate_day = when(changed_on > first_reported, first_reported).otherwise(
        last_reported
    )
    return (
        join_timeline(balances_df, accounts_df, timeline_df)
        .transform(unfold_days, rules, first_candidate_day)
        .withColumn("ledger_balance", balance_as_of(col("day")))
        .withColumn("difference", when(isnotnull("account_number"), difference()))
        .groupBy("account_number")
        .agg(
            bool_or("has_statement").alias("has_statement"),
            F.max("last_statement_date").alias("last_statement_date"),
            union_days("reported_days", rules).alias("reported_days"),
            *measures,
        )
        .filter("has_statement")
        .join(
            timeline_df.filter("account_number IS NOT NULL"), "account_number", "left"
        )
    )


def last_unreported_match(
    low: Column | Decimal, high: Column | Decimal, rules: Rules
) -> Column:
    """Return a summarized account's latest day with no bank balance on which zero would match the ledger."""

    def matches_zero(balance: Column) -> Column:
        return (-zero_if_null(balance)).between(low, high)

    def is_unreported_match(day: Column) -> Column:
        return ~contains_day("reported_days", day, rules) & matches_zero(
            balance_as_of(day)
        )

    return when(
        exists("balances", matches_zero),
        array_max(F.filter(timeline_days(rules), is_unreported_match)),
    )


def with_lag(df: DataFrame) -> DataFrame:
    """Add ``lag_days``, from ``last_reconciled_date`` to ``last_statement_date``, and ``never_reconciled``.

    A match on the day after the last statement counts as zero lag. Lags below -1 stay negative.
    """
    lag = days_between("last_reconciled_date", "last_statement_date")
    return df.withColumns(
        {
            "lag_days": when(lag == -1, 0).otherwise(lag),
            "never_reconciled": lag.isNull(),
        }
    )


def reconcile_accounts(
    activity_df: DataFrame,
    accounts_df: DataFrame,
    timeline_df: DataFrame,
    rules: Rules,
    *measures: Column
) -> DataFrame:
    """Run :func:`summarize_accounts` and add each account number's ``last_reconciled_date`` and lag."""
    reported_match = latest_day(is_within_tolerance(col("difference"), rules)).alias(
        "last_reported_match"
    )
    unreported_match = last_unreported_match(rules.match_low, rules.match_high, rules)
    summary_df = summarize_accounts(
        aggregate_by_balance(activity_df, rules),
        accounts_df,
        timeline_df,
        rules,
        reported_match,
        *measures,
    )
    return with_lag(
        summary_df.withColumn(
            "last_reconciled_date", greatest("last_reported_match", unreported_match)
        )
    )


def reconcile_books(books: Books, rules: Rules, *measures: Column) -> DataFrame:
    """Run :func:`reconcile_accounts` on inputs built from the source tables."""
    activity_df = bank_activity(books.statement_lines, books.manual_balances, rules)
    timeline_df = ledger_timeline(books.ledger_entries, books.accounts, rules)
    return reconcile_accounts(
        activity_df, books.accounts, timeline_df, rules, *measures
    )


def reconciliation_lag(books: Books, rules: Rules) -> DataFrame:
    """Return the dates and lag of every account number with a statement, without filtering by account name."""
    return reconcile_books(books, rules).select(
        "account_number",
        "last_statement_date",
        "last_reconciled_date",
        "lag_days",
        "never_reconciled",
    )


def label_lag(lag_df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``lag_label``: the lag as a string, or ``rules.never_label`` if the account was never reconciled."""
    return lag_df.withColumn(
        "lag_label", coalesce(col("lag_days").cast("string"), lit(rules.never_label))
    )


def parse_lag_label(report_df: DataFrame, rules: Rules) -> DataFrame:
    """Parse ``lag_days`` and ``never_reconciled`` from ``lag_label``. An unparseable label gives a null lag."""
    label = col("lag_label")
    return report_df.withColumns(
        {
            "lag_days": label.try_cast("bigint"),
            "never_reconciled": contains_ignore_case(label, rules.never_marker),
        }
    )


def join_account_names(
    lag_df: DataFrame, accounts_df: DataFrame, rules: Rules
) -> DataFrame:
    """Join each account number's lag to its reportable names, returning one labelled report row per name."""
    dates_df = lag_df.select(
        "account_number", "last_reconciled_date", "lag_days", "never_reconciled"
    )
    names_df = reportable_names(accounts_df, rules).distinct()
    return label_lag(join_summary(names_df, dates_df, ["account_number"]), rules)


def account_report(books: Books, rules: Rules) -> DataFrame:
    """Build the report from the source tables. Excluded names still count toward their account number's balance."""
    return join_account_names(reconcile_books(books, rules), books.accounts, rules)
