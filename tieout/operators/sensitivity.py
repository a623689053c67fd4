"""Sensitivity analysis of the report's rules: tolerances, ledger mode, fee accounts and missing balances."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from tieout.functions.day_sets import union_days
from tieout.functions.money import AMOUNT_TYPE, is_within_tolerance, zero_if_null
from tieout.operators.accounts import filter_reportable
from tieout.operators.bank import bank_activity, fee_rule_applies, aggregate_by_balance
from tieout.operators.indicator import is_overdue, append_null_row, with_overdue_ratio
from tieout.operators.ledger import balance_as_of, ledger_timeline, combined_timeline
from tieout.operators.report import (
    last_unreported_match,
    latest_day,
    reconcile_books,
    reconcile_accounts,
    summarize_accounts,
    with_lag,
)
from tieout.rules import Rules
from tieout.sources.books import Books


def tolerance_sweep(
    books: Books,
    rules: Rules,
    lower_bounds: Sequence[Decimal | int] = (0, -2, -100),
    upper_bounds: Sequence[Decimal | int] = (0, 1, 2, 100),
    grace_periods: Sequence[int] = (0, 1, 3, 7),
) -> DataFrame:
    """Compute the indicator for every combination of tolerance band and grace period in a single pass."""
    bands = list(
        product(_amount_literals(lower_bounds), _amount_literals(upper_bounds))
    )
    exploded_bands = posexplode(
        array(
            *[
                struct(low.alias("match_low"), high.alias("match_high"))
                for low, high in bands
            ]
        )
    ).alias("band_index", "band")
    difference = col("difference")
    last_matches = array(
        *[latest_day(difference.between(low, high)) for low, high in bands]
    )

    summary_df = summarize_accounts(
        aggregate_by_balance(
            bank_activity(books.statement_lines, books.manual_balances, rules), rules
        ),
        books.accounts,
        ledger_timeline(books.ledger_entries, books.accounts, rules),
        rules,
        last_matches.alias("last_matches"),
    )
    reportable_df = append_null_row(
        filter_reportable(summary_df, books.accounts, rules)
    )
    reconciled_on = greatest(
        get("last_matches", "band_index"),
        last_unreported_match(col("band.match_low"), col("band.match_high"), rules),
    )
    lag_df = with_lag(
        reportable_df.select("*", exploded_bands).withColumn(
            "last_reconciled_date", reconciled_on
        )
    )
    overdue_account = when(is_overdue(col("grace_days")), col("account_number"))
    return with_overdue_ratio(
        lag_df.withColumn("grace_days", explode(lit(sorted(set(grace_periods)))))
        .groupBy("band.match_low", "band.match_high", "grace_days")
        .agg(
            count(overdue_account).alias("overdue_accounts"),
            count("account_number").alias("total_accounts"),
        )
    )


def _amount_literals(values: Sequence[Decimal | int]) -> list[Column]:
    return [lit(value).cast(AMOUNT_TYPE) for value in sorted(set(values))]


def _recompute_lag(
    summary: DataFrame, last_reported_match: str, rules: Rules
) -> DataFrame:
    """Recompute the last reconciled date and lag, using the named column as the last match with a bank balance."""
    unreported_match = last_unreported_match(rules.match_low, rules.match_high, rules)
    return with_lag(
        summary.withColumn(
            "last_reconciled_date", greatest(last_reported_match, unreported_match)
        )
    )


def ledger_mode_disagreement(books: Books, rules: Rules) -> DataFrame:
    """Find reportable accounts whose last reconciled date differs between the two ledger modes, in a single pass."""

    def build_mode_columns(mode: str) -> dict[str, Column]:
        overdue = is_overdue(rules.grace_days)
        return {
            f"{mode}_mode_date": col("last_reconciled_date"),
            f"{mode}_mode_overdue": overdue,
        }

    current_balance = when(col("day") >= col("current_from"), col("current_balance"))
    current_match = latest_day(
        is_within_tolerance(
            zero_if_null("bank_balance") - zero_if_null(current_balance), rules
        )
    ).alias("current_match")
    activity_df = bank_activity(books.statement_lines, books.manual_balances, rules)
    timeline_df = combined_timeline(books.ledger_entries, books.accounts, rules)
    mismatched_df = (
        reconcile_accounts(
            activity_df, books.accounts, timeline_df, rules, current_match
        )
        .withColumns(build_mode_columns("historical"))
        .withColumns(
            {"first_day": col("current_from"), "balances": array("current_balance")}
        )
        .transform(_recompute_lag, "current_match", rules)
        .withColumns(build_mode_columns("current"))
        .filter("current_mode_date IS DISTINCT FROM historical_mode_date")
    )
    return filter_reportable(mismatched_df, books.accounts, rules).select(
        "account_number",
        "current_mode_date",
        "historical_mode_date",
        "current_mode_overdue",
        "historical_mode_overdue",
    )


def pending_fee_rule_impact(books: Books, rules: Rules) -> DataFrame:
    """Find reportable accounts whose last reconciled date would change if the fee rule applied to every account.

    Each bank row is flagged with the scenarios in which it counts as a balance, so one aggregation covers both.
    """
    activity_df = bank_activity(
        books.statement_lines, books.manual_balances, replace(rules, fee_accounts=None)
    )
    exempt_is_balance = when(~fee_rule_applies(col("day"), rules), col("was_balance"))
    scenarios = {
        "as_is": coalesce(exempt_is_balance, "is_balance"),
        "extended": col("is_balance"),
    }
    flagged_df = activity_df.withColumns(scenarios).withColumn(
        "is_balance", expr("as_is OR extended")
    )
    is_match = is_within_tolerance(col("difference"), rules)
    summary_df = summarize_accounts(
        aggregate_by_balance(flagged_df, rules, *map(col, scenarios)),
        books.accounts,
        ledger_timeline(books.ledger_entries, books.accounts, rules),
        rules,
        *[
            latest_day(col(name) & is_match).alias(f"{name}_match")
            for name in scenarios
        ],
        *[
            union_days(when(col(name), col("reported_days")), rules).alias(
                f"{name}_days"
            )
            for name in scenarios
        ],
    )
    affected_df = (
        _recompute_lag(
            summary_df.withColumn("reported_days", col("extended_days")),
            "extended_match",
            rules,
        )
        .withColumnsRenamed(
            {"last_reconciled_date": "new_reconciled_date", "lag_days": "new_lag_days"}
        )
        .withColumn("reported_days", col("as_is_days"))
        .transform(_recompute_lag, "as_is_match", rules)
        .filter("last_reconciled_date IS DISTINCT FROM new_reconciled_date")
    )
    return filter_reportable(affected_df, books.accounts, rules).select(
        "account_number",
        "last_reconciled_date",
        "lag_days",
        "new_reconciled_date",
        "new_lag_days",
    )


def matches_without_evidence(books: Books, rules: Rules) -> DataFrame:
    """Find reportable accounts whose latest match exists only because a missing balance defaults to zero."""
    has_both_balances = expr("bank_balance IS NOT NULL AND ledger_balance IS NOT NULL")
    last_evidence_date = latest_day(
        has_both_balances & is_within_tolerance(col("difference"), rules)
    )
    unsupported_df = reconcile_books(
        books, rules, last_evidence_date.alias("last_evidence_date")
    ).filter("last_reconciled_date IS DISTINCT FROM last_evidence_date")
    is_ledger_missing = balance_as_of(col("last_reconciled_date")).isNull()
    return filter_reportable(unsupported_df, books.accounts, rules).select(
        "account_number",
        "last_reconciled_date",
        "lag_days",
        when(is_ledger_missing, "ledger").otherwise("bank").alias("missing_side"),
        "last_evidence_date",
    )
