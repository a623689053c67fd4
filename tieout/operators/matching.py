"""Line-by-line matching of ledger entries with statement movements.

Items with the same account number, amount and day are interchangeable, so matching works on their counts
and never joins individual entries to individual movements.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    date_add,
    datediff,
    element_at,
    exists,
    expr,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from tieout.functions.dates import days_between, posting_day
from tieout.functions.money import zero_if_null, signed_amount
from tieout.functions.windows import so_far
from tieout.operators.accounts import attach_number
from tieout.operators.bank import in_period, is_movement_line
from tieout.operators.skew import with_blockwise_running_aggregate, task_rows
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

# A lot is a group of items with the same values in these columns.
MATCH_KEYS = ["account_number", "day", "amount"]
_ACCOUNT_AMOUNT_KEYS = ["account_number", "amount"]


def _filter_matchable(df: DataFrame, rules: Rules) -> DataFrame:
    return df.filter(in_period(posting_day(), rules) & (col("amount") != 0))


def ledger_items(entries: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Return the period's non-zero entries that have an account number, with signed amounts."""
    return attach_number(_filter_matchable(entries, rules), accounts).select(
        "entry_id",
        "account_number",
        posting_day().alias("day"),
        signed_amount(rules).alias("amount"),
        "posted_at",
    )


def bank_movements(lines: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Return the period's statement movements that have an account number, including duplicate deliveries."""
    movements = _filter_matchable(lines, rules).filter(is_movement_line(rules))
    return attach_number(movements, accounts).withColumn("day", posting_day())


def bank_items(lines: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Return :func:`bank_movements` with redelivered lines deduplicated."""
    dedup_keys = ["account_id", "posted_at", "line_type"]
    return (
        bank_movements(lines, accounts, rules)
        .select(*MATCH_KEYS, *dedup_keys)
        .distinct()
        .select(*MATCH_KEYS, "posted_at")
    )


def get_ledger_and_bank_items(
    books: Books, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger items and bank items from the source tables."""
    return (
        ledger_items(books.ledger_entries, books.accounts, rules),
        bank_items(books.statement_lines, books.accounts, rules),
    )


def count_items(
    ledger: DataFrame, bank: DataFrame, bank_count_col: str | None = None
) -> DataFrame:
    """Count ``ledger_items`` and ``bank_items`` per lot, weighting bank rows by ``bank_count_col`` if given."""
    zero, one = lit(0), lit(1)
    items = ledger.select(
        *MATCH_KEYS, one.alias("ledger_items"), zero.alias("bank_items")
    ).union(bank.select(*MATCH_KEYS, zero, bank_count_col or one))
    return items.groupBy(*MATCH_KEYS).agg(
        F.sum("ledger_items").alias("ledger_items"),
        F.sum("bank_items").alias("bank_items"),
    )


def match_same_day(counts: DataFrame) -> DataFrame:
    """Add ``matched_items``: the number of ledger entries matched to bank movements in the same lot."""
    return counts.withColumn("matched_items", least("ledger_items", "bank_items"))


def open_items(counts: DataFrame, rules: Rules) -> DataFrame:
    """Return the items left open after one-to-one FIFO matching of equal amounts, with no limit on the date gap."""
    total_window = Window.partitionBy(*_ACCOUNT_AMOUNT_KEYS)
    running_window = so_far(_ACCOUNT_AMOUNT_KEYS, "day")

    def count_unmatched(side_col: str, opposite_col: str) -> Column:
        return least(
            side_col,
            F.sum(side_col).over(running_window)
            - F.sum(opposite_col).over(total_window),
        )

    open_counts = counts.select(
        *MATCH_KEYS,
        count_unmatched("ledger_items", "bank_items").alias("ledger_open"),
        count_unmatched("bank_items", "ledger_items").alias("bank_open"),
    )
    return open_counts.select(
        *MATCH_KEYS,
        when(col("ledger_open") > 0, "ledger").otherwise("bank").alias("side"),
        greatest("ledger_open", "bank_open").alias("open_count"),
        days_between("day", lit(rules.as_of)).alias("age_days"),
    ).filter("open_count > 0")


def allocate_matches(counts: DataFrame, rules: Rules) -> DataFrame:
    """Match lots at increasing date gaps, from 0 days up to ``rules.clearing_days``.

    Returns the lots that are not fully matched on the same day. ``ledger_left`` and ``bank_left`` count the
    unmatched items, and element *g* of ``paired_within`` counts the entries matched at a gap of at most *g*.
    All gaps share one shuffle and one sort, over at most one row per day.
    """
    ledger_count = col("ledger_items")
    bank_count = col("bank_items")
    same_day_matches = least(ledger_count, bank_count)
    lots = counts.filter(ledger_count != bank_count).select(
        *MATCH_KEYS,
        ledger_count,
        unix_date("day").alias("day_number"),
        (ledger_count - same_day_matches).alias("ledger_left"),
        (bank_count - same_day_matches).alias("bank_left"),
        array(same_day_matches).alias("paired_within"),
    )
    day_window = Window.partitionBy(*_ACCOUNT_AMOUNT_KEYS).orderBy("day_number")

    def count_unmatched(side_col: str, opposite_col: str, offset: int) -> Column:
        candidate_count = F.max(opposite_col).over(
            day_window.rangeBetween(offset, offset)
        )
        return greatest(col(side_col) - zero_if_null(candidate_count), lit(0))

    cumulative_matches = array_append(
        "paired_within", ledger_count - col("ledger_left")
    )
    for gap in range(1, rules.clearing_days + 1):
        lots = lots.withColumns(
            {
                "ledger_left": count_unmatched("ledger_left", "bank_left", gap),
                "bank_left": count_unmatched("bank_left", "ledger_left", -gap),
            }
        ).withColumn("paired_within", cumulative_matches)
    return lots.drop("day_number")


def assign_bank_days(
    ledger: DataFrame, allocation: DataFrame, how: str = "left"
) -> DataFrame:
    """Assign each item a ``bank_day`` from a materialized :func:`allocate_matches`, lowest ``entry_id`` first.

    Items whose lot is missing from the allocation are matched on the same day, or dropped if ``how`` is "inner".
    """
    lot_size = col("ledger_items")
    # Order matters only in a lot whose entries have different match outcomes.
    needs_ordering = exists(
        "paired_within",
        lambda match_count: (match_count > 0) & (match_count < lot_size),
    )
    lots = allocation.select(
        *MATCH_KEYS, "paired_within", lot_size, needs_ordering.alias("contested")
    )
    items = ledger.join(lots, MATCH_KEYS, how)
    is_skewed = col("contested") & (lot_size > task_rows(ledger))

    # Each entry of an uncontested lot gets its own window partition, spreading even the largest lot over all tasks.
    rank_window = Window.partitionBy(
        *MATCH_KEYS, expr("if(contested, NULL, entry_id)")
    ).orderBy("entry_id")
    ranked = items.filter(~is_skewed.eqNullSafe(True)).withColumn(
        "turn", row_number().over(rank_window)
    )
    if not lots.filter(is_skewed).isEmpty():
        skewed_items = materialize(items.filter(is_skewed)).withColumn("one", lit(1))
        ranked = ranked.unionByName(
            with_blockwise_running_aggregate(
                skewed_items, MATCH_KEYS, "entry_id", F.sum, "one", "turn"
            ).drop("one")
        )

    gap = array_size(
        F.filter("paired_within", lambda match_count: match_count < col("turn"))
    )
    bank_day = when(isnull("paired_within"), col("day")).when(
        col("turn") <= element_at("paired_within", -1), date_add("day", gap)
    )
    return ranked.select(*ledger.columns, bank_day.alias("bank_day"))


def match_nearest_first(ledger: DataFrame, bank: DataFrame, rules: Rules) -> DataFrame:
    """Match ledger items one-to-one with bank movements and add ``bank_day``, which is null for unmatched items."""
    return assign_bank_days(
        ledger, materialize(allocate_matches(count_items(ledger, bank), rules))
    )


def get_unmatched_items(
    ledger: DataFrame, bank: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger items and bank lots (with ``bank_left`` counts) unmatched by :func:`match_nearest_first`."""
    allocation = materialize(allocate_matches(count_items(ledger, bank), rules))
    unmatched = assign_bank_days(
        ledger, allocation.filter("ledger_left > 0"), "inner"
    ).filter("bank_day IS NULL")
    return unmatched.drop("bank_day"), allocation.filter("bank_left > 0").select(
        *MATCH_KEYS, "bank_left"
    )


def split_by_confirmation(
    ledger: DataFrame,
    bank: DataFrame,
    max_gap_days: int,
    *,
    distinct_lots: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ledger items into those with and without a bank movement of equal amount up to ``max_gap_days`` later.

    Set ``distinct_lots`` if ``bank`` already has one row per lot. This avoids a shuffle without changing the result.
    """
    lots = bank.select(*MATCH_KEYS).toDF("bank_number", "bank_day", "bank_amount")
    lots = lots if distinct_lots else lots.distinct()
    within_max_gap = datediff("bank_day", "day").between(0, max_gap_days)
    join_condition = (
        expr("bank_number = account_number AND bank_amount = amount") & within_max_gap
    )
    # Avoid an anti join: Spark would run it once per branch of a union of items, fetching and sorting all lots each time.
    unconfirmed = (
        ledger.join(lots, join_condition, "left")
        .filter("bank_day IS NULL")
        .drop(*lots.columns)
    )
    return ledger.join(lots, join_condition, "left_semi"), unconfirmed
