"""Row-level comparison of bank and ledger balances.

The difference is always bank minus ledger, and a missing balance counts as zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from tieout.functions.day_sets import collect_days, contains_day, union_days
from tieout.functions.money import TOTAL_TYPE, is_within_tolerance, zero_if_null
from tieout.operators.accounts import account_numbers, attach_number
from tieout.operators.bank import (
    available_balances,
    bank_activity,
    bank_balances,
    in_period,
    manual_bank_balances,
)
from tieout.operators.ledger import balance_as_of, ledger_timeline, timeline_days
from tieout.operators.skew import join_summary
from tieout.rules import Rules
from tieout.sources.books import Books

# Status labels shown to finance staff.
RECONCILED_STATUS = "Corretamente conciliada com o banco"
PENDING_STATUS = "Conciliações pendentes"


def difference() -> Column:
    """Return ``bank_balance`` minus ``ledger_balance``. Never null."""
    return (zero_if_null("bank_balance") - zero_if_null("ledger_balance")).cast(
        TOTAL_TYPE
    )


def join_timeline(
    rows: DataFrame, accounts: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Join rows with a known ``account_id`` to their ``account_number`` and its timeline, if any.

    Timelines are joined to the account master first, so that ``rows`` is joined only once.
    """
    valid_timelines = timeline.filter("account_number IS NOT NULL")
    return rows.join(
        join_summary(
            account_numbers(accounts), valid_timelines, ["account_number"], "left"
        ),
        "account_id",
    )


def compare_balances(
    books: Books, rules: Rules, count_repeats: bool = True
) -> DataFrame:
    """Return one row per bank balance in the period, and one per ledger day with no bank balance.

    This is a full outer join on account number and day, built as a union of two branches: the first can be
    split on hot keys, and the second explodes its days after the last shuffle. Disabling ``count_repeats``
    skips the join between balances and fees and returns the same rows, but duplicate counts may differ.
    """
    lines = books.statement_lines
    manual = books.manual_balances
    day = col("day")
    timeline = ledger_timeline(books.ledger_entries, books.accounts, rules)
    ledger_cols = ["account_number", "day", balance_as_of(day).alias("ledger_balance")]

    if count_repeats:
        bank = bank_balances(lines, manual, rules).filter(in_period(day, rules))
    else:
        bank = bank_activity(lines, manual, rules).filter(
            col("is_balance") & in_period(day, rules)
        )
    with_bank = join_timeline(bank, books.accounts, timeline).select(
        *ledger_cols, "bank_balance"
    )

    # Fees change balance values, but not which days have a balance.
    reported_days = (
        available_balances(lines, rules)
        .unionByName(manual_bank_balances(manual, rules))
        .filter(in_period(day, rules))
        .groupBy("account_id")
        .agg(collect_days(day, rules).alias("reported_days"))
        .transform(attach_number, books.accounts)
        .groupBy("account_number")
        .agg(union_days("reported_days", rules).alias("reported_days"))
    )
    ledger_only = (
        timeline.join(reported_days, "account_number", "left")
        .withColumn("day", explode(timeline_days(rules)))
        .filter(~contains_day("reported_days", day, rules))
        .select(*ledger_cols)
    )
    return with_bank.unionByName(ledger_only, allowMissingColumns=True).withColumn(
        "difference", difference()
    )


def classify_status(comparisons: DataFrame, rules: Rules) -> DataFrame:
    """Add three status columns derived from ``difference``, which may disagree with each other.

    ``status`` is the label shown to staff, and treats any bank balance below the ledger as reconciled.
    ``three_way_status`` distinguishes the two directions. ``matched`` is the flag used by the report.
    """
    diff = col("difference")
    tolerance = rules.status_tolerance
    three_way_status = when(diff > tolerance, "pending").when(
        diff < -tolerance, "ledger_above_bank"
    )
    return comparisons.withColumns(
        {
            "status": when(diff > tolerance, PENDING_STATUS).otherwise(
                RECONCILED_STATUS
            ),
            "three_way_status": three_way_status.otherwise("reconciled"),
            "matched": is_within_tolerance(diff, rules),
        }
    )


def matched_days(comparisons: DataFrame, rules: Rules) -> DataFrame:
    """Keep comparisons where the bank and ledger balances match within tolerance."""
    return comparisons.filter(is_within_tolerance(col("difference"), rules))


def last_reconciled_date(matched: DataFrame) -> DataFrame:
    """Return the latest matched day for each account number."""
    return matched.groupBy("account_number").agg(
        F.max("day").alias("last_reconciled_date")
    )
