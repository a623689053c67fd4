"""Bank balances from the statement feed and the manually entered feed.

Bank balances are never summed and neither feed takes precedence: each balance is compared with the
ledger independently, and any one of them can reconcile its day.

Some banks report an overdrawn account as a zero balance with the shortfall listed as a pending fee.
For accounts in ``rules.fee_accounts``, that fee replaces the zero balance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    explode_outer,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from tieout.functions.dates import posting_day
from tieout.functions.day_sets import collect_days, contains_day
from tieout.functions.text import has_label
from tieout.operators.accounts import join_account_number
from tieout.rules import Rules

STATEMENT_FEED = "statement"
MANUAL_FEED = "manual"


def is_balance_line(rules: Rules) -> Column:
    """Return whether a statement line reports the available balance."""
    return has_label(col("line_type"), rules.balance_label)


def is_fee_line(rules: Rules) -> Column:
    """Return whether a statement line is a pending fee."""
    return has_label(col("line_type"), rules.fee_label)


def is_movement_line(rules: Rules) -> Column:
    """Return whether a statement line is a cash movement. Unlabelled lines count as movements."""
    return ~is_balance_line(rules) & ~is_fee_line(rules)


def in_period(day: Column, rules: Rules) -> Column:
    """Return whether ``day`` falls within the reconciliation period."""
    return day.between(rules.cutoff, rules.as_of)


def fee_rule_applies(day: Column, rules: Rules) -> Column:
    """Return whether the fee rule applies to an ``account_id`` on ``day``."""
    account_id = col("account_id")
    is_fee_account = (
        account_id.isNotNull()
        if rules.fee_accounts is None
        else account_id.isin(*rules.fee_accounts)
    )
    return is_fee_account & (day >= rules.cutoff)


def available_balances(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return ``account_id``, ``day`` and ``bank_balance`` for all balance lines, regardless of date."""
    return lines.filter(is_balance_line(rules)).select(
        "account_id", posting_day().alias("day"), col("amount").alias("bank_balance")
    )


def pending_fees(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return ``account_id``, ``day`` and ``fee`` for fee lines on or after the cutoff."""
    return lines.filter(is_fee_line(rules) & (posting_day() >= rules.cutoff)).select(
        "account_id", posting_day().alias("day"), col("amount").alias("fee")
    )


def manual_bank_balances(
    manual: DataFrame, rules: Rules, *extra_cols: Column
) -> DataFrame:
    """Return ``account_id``, ``day``, ``bank_balance`` and ``extra_cols`` for manual rows on or after the cutoff."""
    return manual.filter(posting_day() >= rules.cutoff).select(
        "account_id",
        posting_day().alias("day"),
        col("balance").alias("bank_balance"),
        *extra_cols
    )


def apply_pending_fees(balances: DataFrame, fees: DataFrame, rules: Rules) -> DataFrame:
    """Apply the fee rule to balance lines, and add ``fee_applied``.

    A fee account's balance line produces one row per fee line on the same day. Only fee accounts are
    joined, so all other accounts avoid the shuffle.
    """
    is_eligible = fee_rule_applies(col("day"), rules)
    fee_applied = expr("(bank_balance = 0 AND fee < 0) IS TRUE")
    adjusted = (
        balances.filter(is_eligible)
        .join(fees.filter(is_eligible), ["account_id", "day"], "left")
        .select(
            "account_id",
            "day",
            when(fee_applied, col("fee"))
            .otherwise(col("bank_balance"))
            .alias("bank_balance"),
            fee_applied.alias("fee_applied"),
        )
    )
    return adjusted.unionByName(
        balances.filter(~is_eligible.eqNullSafe(True)).withColumn(
            "fee_applied", lit(False)
        )
    )


def bank_balances(lines: DataFrame, manual: DataFrame, rules: Rules) -> DataFrame:
    """Return all balances from both feeds, including duplicates, with ``feed`` and ``fee_applied``."""
    statement_balances = apply_pending_fees(
        available_balances(lines, rules), pending_fees(lines, rules), rules
    )
    manual_balances = manual_bank_balances(
        manual, rules, lit(MANUAL_FEED).alias("feed"), lit(False).alias("fee_applied")
    )
    combined = statement_balances.withColumn("feed", lit(STATEMENT_FEED)).unionByName(
        manual_balances
    )
    return combined.select("account_id", "day", "feed", "bank_balance", "fee_applied")


def split_by_fee_rule(
    lines: DataFrame, rules: Rules, *extra_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those unaffected by the fee rule and the zero balances and fees subject to it.

    Both DataFrames have ``account_id``, ``day``, ``is_balance``, ``bank_balance`` and ``extra_cols``. For a
    fee, ``bank_balance`` is the value that would replace a zero balance.
    """
    day = posting_day()
    amount = col("amount")
    is_balance = is_balance_line(rules)
    is_eligible = fee_rule_applies(day, rules) & when(
        is_balance, amount == 0
    ).otherwise(is_fee_line(rules))
    common_cols = [
        "account_id",
        day.alias("day"),
        is_balance.alias("is_balance"),
        *extra_cols,
    ]
    return (
        lines.filter(~is_eligible.eqNullSafe(True)).select(
            *common_cols, amount.alias("bank_balance")
        ),
        lines.filter(is_eligible).select(
            *common_cols, least(amount, lit(0)).alias("bank_balance")
        ),
    )


def bank_activity(lines: DataFrame, manual: DataFrame, rules: Rules) -> DataFrame:
    """Return all reported bank activity, for callers that do not depend on duplicate counts.

    Rows with ``is_balance`` have the same values as :func:`bank_balances`, but duplicate counts may differ.
    Other rows only indicate that the statement had a line on that ``day``. Fees are not joined to
    balance lines: a day's zero balance is evaluated once per distinct fee, after deduplication.
    Rows subject to the fee rule keep their original ``is_balance`` flag in ``was_balance``.
    """
    unaffected_lines, eligible_lines = split_by_fee_rule(lines, rules)
    day_window = Window.partitionBy("account_id", "day")
    is_zero_balance = col("is_balance")
    has_no_fees = bool_and(is_zero_balance).over(day_window)
    has_zero_balance = bool_or(is_zero_balance).over(day_window)
    balance_flags = {
        "was_balance": is_zero_balance,
        "is_balance": when(is_zero_balance, has_no_fees).otherwise(has_zero_balance),
    }
    adjusted = eligible_lines.distinct().withColumns(balance_flags)
    manual_activity = manual_bank_balances(
        manual, rules, lit(MANUAL_FEED).alias("feed"), lit(True).alias("is_balance")
    )
    statement_activity = unaffected_lines.unionByName(
        adjusted, allowMissingColumns=True
    ).withColumn("feed", lit(STATEMENT_FEED))
    return statement_activity.unionByName(manual_activity, allowMissingColumns=True)


def reported_balances(lines: DataFrame, manual: DataFrame, rules: Rules) -> DataFrame:
    """Filter :func:`bank_activity` to non-null balances within the reconciliation period."""
    activity = bank_activity(lines, manual, rules).filter(in_period(col("day"), rules))
    return activity.filter("is_balance AND bank_balance IS NOT NULL")


def aggregate_by_balance(
    activity: DataFrame, rules: Rules, *extra_keys: Column
) -> DataFrame:
    """Pre-aggregate :func:`bank_activity` to one row per ``account_id`` and ``bank_balance`` before any join.

    This greatly reduces shuffle volume: an unchanged balance repeats daily, and all of an account's movements
    collapse into one row. ``reported_days`` holds the days in the period on which the balance was reported,
    from ``first_reported`` to ``last_reported``. ``has_statement`` and ``last_statement_date``
    describe the group's statement lines. ``extra_keys`` are additional grouping keys.
    """
    day = col("day")
    is_statement = col("feed") == STATEMENT_FEED
    with_reported_on = activity.withColumn(
        "reported_on", when(col("is_balance") & in_period(day, rules), day)
    )
    balance = when(isnotnull("reported_on"), col("bank_balance"))
    return with_reported_on.groupBy(
        "account_id", balance.alias("bank_balance"), *extra_keys
    ).agg(
        collect_days("reported_on", rules).alias("reported_days"),
        F.min("reported_on").alias("first_reported"),
        F.max("reported_on").alias("last_reported"),
        bool_or(is_statement).alias("has_statement"),
        F.max(when(is_statement, day)).alias("last_statement_date"),
    )


def unfold_days(
    folded: DataFrame, rules: Rules, start: Column | str = "first_reported"
) -> DataFrame:
    """Explode aggregated rows to one per reported ``day`` from ``start`` on. Rows without any get a null day."""
    day = col("day")
    exploded = folded.withColumn("day", explode_outer(sequence(start, "last_reported")))
    return exploded.filter(day.isNull() | contains_day("reported_days", day, rules))


def last_statement_date(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the date of the latest statement line of any type for each account number."""
    latest_per_id = lines.groupBy("account_id").agg(
        F.max("posted_at").alias("posted_at")
    )
    return (
        join_account_number(latest_per_id, accounts)
        .groupBy("account_number")
        .agg(F.max(posting_day()).alias("last_statement_date"))
    )
