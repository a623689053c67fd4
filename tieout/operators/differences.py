"""Drill-down for the reconciliation indicator: daily differences, how they change, and their likely causes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tieout.functions.money import (
    TOTAL_TYPE,
    is_within_tolerance,
    zero_if_null,
    sum_or_zero,
)
from tieout.functions.windows import day_ordered_window, so_far
from tieout.operators.bank import aggregate_by_balance, reported_balances, unfold_days
from tieout.operators.comparison import join_timeline, difference
from tieout.operators.ledger import balance_as_of, historical_timeline
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.workspace import materialize


def daily_differences(books: Books, rules: Rules) -> DataFrame:
    """Compare one bank balance per account number and reported day with the ledger balance as of that day.

    If a day has several bank balances, prefer one within tolerance, then the nearest, then the higher.
    """
    balances = aggregate_by_balance(
        reported_balances(books.statement_lines, books.manual_balances, rules), rules
    )
    timeline = historical_timeline(books.ledger_entries, books.accounts, rules)
    bank = col("bank_balance")
    ledger = col("ledger_balance")
    # The tolerance range includes zero, so the best balance is the nearest one above or below the ledger balance.
    nearest_balances = (
        join_timeline(
            balances, books.accounts.filter("account_number IS NOT NULL"), timeline
        )
        .transform(unfold_days, rules)
        .withColumn("ledger_balance", zero_if_null(balance_as_of(col("day"))))
        .groupBy("account_number", "day")
        .agg(
            any_value(ledger).alias("ledger_balance"),
            F.min(when(bank >= ledger, bank)).alias("above"),
            F.max(when(bank < ledger, bank)).alias("below"),
        )
    )
    above, below = col("above"), col("below")
    above_matches = is_within_tolerance(above - ledger, rules)
    below_matches = is_within_tolerance(below - ledger, rules)
    prefer_below = when(above_matches != below_matches, below_matches).otherwise(
        ledger - below < above - ledger
    )
    best_balance = when(
        above.isNull() | (below.isNotNull() & prefer_below), below
    ).otherwise(above)
    return (
        nearest_balances.select(
            "account_number",
            "day",
            "ledger_balance",
            best_balance.alias("bank_balance"),
        )
        .withColumn("difference", difference())
        .withColumn("matched", is_within_tolerance(col("difference"), rules))
    )


def break_episodes(differences: DataFrame) -> DataFrame:
    """Return one row per account number and run of consecutive unmatched days. ``resolved_on`` is null if still open."""
    lookahead_window = so_far(["account_number"], desc("day"))
    next_matched_day = F.min(when(col("matched"), col("day"))).over(lookahead_window)
    return (
        differences.withColumn("resolved_on", next_matched_day)
        .filter("NOT matched")
        .groupBy("account_number", "resolved_on")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("observed_days"),
            F.max(F.abs("difference")).alias("largest_difference"),
        )
        .select(
            "account_number",
            "first_day",
            "last_day",
            "observed_days",
            "largest_difference",
            "resolved_on",
        )
    )


def top_differences_per_day(differences: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` unmatched differences by absolute value, with their share of its unmatched total."""
    unmatched = differences.filter("NOT matched")
    abs_diff = F.abs("difference")
    # Spark applies the limit within each input partition first, so no task has to process all of a day's rows.
    rank = row_number().over(
        Window.partitionBy("day").orderBy(abs_diff.desc(), "account_number")
    )
    top_rows = unmatched.withColumn("place", rank).filter(col("place") <= top_n)
    day_totals = unmatched.groupBy("day").agg(
        F.sum(abs_diff).cast("double").alias("day_total")
    )
    share = (abs_diff.cast("double") / col("day_total")).alias("day_share")
    return top_rows.join(day_totals, "day").select(
        "day", "place", "account_number", "difference", share
    )


def difference_jumps(differences: DataFrame, rules: Rules) -> DataFrame:
    """Return rows whose difference changed by more than the width of the tolerance range since ``previous_day``."""
    window = day_ordered_window("account_number")
    jumps = differences.select(
        "account_number",
        "day",
        lag("day").over(window).alias("previous_day"),
        (col("difference") - lag("difference").over(window)).alias("jump"),
    )
    return jumps.filter(F.abs("jump") > rules.match_high - rules.match_low)


def difference_causes(
    jumps: DataFrame, ledger_items: DataFrame, bank_items: DataFrame
) -> DataFrame:
    """Label each jump with the first ``cause`` that explains it.

    In priority order: an unbooked bank movement, an uncleared ledger entry, an entry booked with the
    wrong sign, or transposed digits, which always change an amount by a multiple of nine cents.
    """
    jumps = materialize(jumps)
    jump = col("jump")
    # Maps each cause to the side and doubled amount of the item that would indicate it.
    criteria_by_cause = {
        "bank_line": ("bank", 2 * jump),
        "ledger_entry": ("ledger", -2 * jump),
        "wrong_sign": ("ledger", -jump),
    }
    candidate_causes = [
        struct(
            lit(rank).alias("rank"),
            lit(side).alias("side"),
            doubled_amount.alias("doubled"),
        )
        for rank, (side, doubled_amount) in enumerate(criteria_by_cause.values())
    ]

    def select_join_keys(items: DataFrame, side: str) -> DataFrame:
        doubled_amount = (2 * col("amount")).cast(TOTAL_TYPE).alias("doubled")
        return items.select(
            "account_number",
            col("day").alias("item_day"),
            lit(side).alias("side"),
            doubled_amount,
        )

    # An account number's jumps cover disjoint date ranges, so each item matches at most one jump.
    matched_causes = (
        select_join_keys(bank_items, "bank")
        .union(select_join_keys(ledger_items, "ledger"))
        .join(
            jumps.select("*", inline(array(*candidate_causes))),
            ["account_number", "side", "doubled"],
        )
        .filter("item_day > previous_day AND item_day <= day")
    )
    fallback_cause = when(expr("jump % 0.09 = 0"), "digit_slip").otherwise(
        "unexplained"
    )
    return (
        jumps.unionByName(matched_causes, allowMissingColumns=True)
        .groupBy(*jumps.columns)
        .agg(
            coalesce(
                get(lit(list(criteria_by_cause)), F.min("rank")), fallback_cause
            ).alias("cause")
        )
    )


def offsetting_differences(jumps: DataFrame) -> DataFrame:
    """Find days and amounts where the difference rises for exactly one account number and falls for exactly one.

    This pattern indicates an entry booked to the wrong account.
    """
    is_increase = col("jump") > 0
    account_number = col("account_number")
    return (
        jumps.groupBy("day", F.abs("jump").alias("amount"))
        .agg(
            count("*").alias("numbers"),
            F.max(when(is_increase, account_number)).alias("rising_number"),
            F.max(when(~is_increase, account_number)).alias("falling_number"),
        )
        .filter(
            "numbers = 2 AND rising_number IS NOT NULL AND falling_number IS NOT NULL"
        )
        .drop("numbers")
    )


def reconciliation_bridge(differences: DataFrame, open_items: DataFrame) -> DataFrame:
    """Break down each account number's last reported balance: ledger + unbooked - uncleared + unexplained = bank."""
    latest_record = F.max(struct("day", "ledger_balance", "bank_balance"))
    latest_balances = (
        differences.groupBy("account_number")
        .agg(latest_record.alias("last"))
        .select("account_number", "last.*")
    )
    outstanding = open_items.groupBy(
        col("account_number").alias("item_number"), col("day").alias("item_day"), "side"
    ).agg(F.sum(col("amount") * col("open_count")).alias("money"))
    return (
        latest_balances.join(
            outstanding,
            expr("item_number = account_number AND item_day <= day"),
            "left",
        )
        .groupBy(*latest_balances.columns)
        .agg(
            sum_or_zero(when(col("side") == "bank", col("money"))).alias("unbooked"),
            sum_or_zero(when(col("side") == "ledger", col("money"))).alias("uncleared"),
        )
        .withColumn(
            "unexplained", expr("bank_balance - ledger_balance - unbooked + uncleared")
        )
        .select(
            "account_number",
            "day",
            "ledger_balance",
            "unbooked",
            "uncleared",
            "unexplained",
            "bank_balance",
        )
    )
