"""Detect suspicious ledger entries: duplicate postings, reversals and outlier amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, row_number, struct, when

from tieout.functions.dates import days_between, to_microseconds, posting_day
from tieout.functions.money import AMOUNT_TYPE, cents, is_credit
from tieout.operators.skew import (
    join_summary,
    with_running_aggregate,
    with_blockwise_running_aggregate,
    split_hot_groups,
    repartition_by_row_count,
)
from tieout.rules import Rules
from tieout.sources.workspace import materialize

_ACCOUNT_SIDE_KEYS = ["account_id", "side"]


def _with_side(entries: DataFrame, rules: Rules) -> DataFrame:
    side = when(is_credit(rules), "credit").otherwise("debit")
    return entries.filter("account_id IS NOT NULL").withColumn("side", side)


def double_posted_entries(entries: DataFrame, rules: Rules) -> DataFrame:
    """Find entries that duplicate the account, side, timestamp and amount of one with a lower ``entry_id``."""
    dedup_keys = [*_ACCOUNT_SIDE_KEYS, "posted_at", "amount"]
    candidates = _with_side(entries, rules).filter(
        "posted_at IS NOT NULL AND amount != 0"
    )
    regular_rows, hot_rows = split_hot_groups(candidates, dedup_keys)

    with_original_id = regular_rows.withColumn(
        "original_entry_id", F.min("entry_id").over(Window.partitionBy(*dedup_keys))
    )
    if hot_rows is not None:
        originals = materialize(
            hot_rows.groupBy(*dedup_keys).agg(
                F.min("entry_id").alias("original_entry_id")
            )
        )
        with_original_id = with_original_id.unionByName(
            join_summary(hot_rows, originals, dedup_keys)
        )
    duplicates = with_original_id.filter("entry_id != original_entry_id")
    return duplicates.select(
        "entry_id", "original_entry_id", "account_id", "posted_at", "amount"
    )


def reversal_pairs(entries: DataFrame, rules: Rules) -> DataFrame:
    """Pair each negative entry with the latest entry of the opposite amount posted at or before it.

    The as-of join is implemented as a running maximum over the timestamps of each account and amount,
    which avoids joining a frequently recurring amount to all of its earlier occurrences.
    """
    join_keys = [*_ACCOUNT_SIDE_KEYS, "size"]
    dated_entries = (
        _with_side(entries, rules)
        .filter("posted_at IS NOT NULL")
        .withColumn("size", F.abs("amount"))
    )
    reversals = materialize(
        dated_entries.filter("amount < 0").select(
            "entry_id", *join_keys, "posted_at", "amount"
        )
    )
    related_entries = join_summary(
        dated_entries, reversals.select(*join_keys).distinct(), join_keys, "left_semi"
    )

    original_id = F.max(when(col("amount") > 0, col("entry_id")))
    candidate = when(
        original_id.isNotNull(), struct("posted_at", original_id.alias("entry_id"))
    )
    per_timestamp = materialize(
        related_entries.groupBy(*join_keys, "posted_at")
        .agg(
            candidate.alias("candidate"),
            bool_or(col("amount") < 0).alias("has_reversal"),
        )
        .withColumn("position", to_microseconds(col("posted_at")))
    )
    originals = with_running_aggregate(
        per_timestamp, join_keys, "position", F.max, "candidate", "original"
    ).filter("has_reversal")
    return join_summary(reversals, originals, [*join_keys, "posted_at"]).select(
        "entry_id",
        "account_id",
        "amount",
        col("original.entry_id").alias("original_entry_id"),
        days_between(col("original.posted_at").cast("date"), posting_day()).alias(
            "days_open"
        ),
    )


def unusual_entries(
    entries: DataFrame, rules: Rules, mad_threshold: int = 30, min_entries: int = 20
) -> DataFrame:
    """Find positive amounts more than ``mad_threshold`` median absolute deviations (MAD) above the account median.

    Credits and debits are evaluated separately. Both medians are exact and use the lower of two middle values.
    """
    positive_entries = (
        _with_side(entries, rules)
        .filter("amount > 0")
        .select("entry_id", *_ACCOUNT_SIDE_KEYS, "amount")
    )
    regular_rows, hot_rows = split_hot_groups(positive_entries, _ACCOUNT_SIDE_KEYS)

    with_stats = (
        repartition_by_row_count(regular_rows, _ACCOUNT_SIDE_KEYS, entries.count())
        .withColumn("entries", count("*").over(Window.partitionBy(*_ACCOUNT_SIDE_KEYS)))
        .filter(col("entries") >= min_entries)
        .transform(_median_by_sorting, col("amount"), "median_amount")
        .transform(_median_by_sorting, _absolute_deviation(), "median_deviation")
    )
    if hot_rows is not None:
        with_stats = with_stats.unionByName(
            _compute_hot_key_medians(hot_rows).filter(col("entries") >= min_entries)
        )
    mad = col("median_deviation")
    is_outlier = (mad > 0) & (
        col("amount") - col("median_amount") > mad_threshold * mad
    )
    return with_stats.filter(is_outlier).drop("entries")


def _absolute_deviation() -> Column:
    return F.abs(col("amount") - col("median_amount")).cast(AMOUNT_TYPE)


def _median_rank() -> Column:
    return expr("(entries + 1) DIV 2")


def _median_by_sorting(rows: DataFrame, value: Column, name: str) -> DataFrame:
    window = Window.partitionBy(*_ACCOUNT_SIDE_KEYS)
    median_value = when(
        row_number().over(window.orderBy(value)) == _median_rank(), value
    )
    return rows.withColumn(name, median_value).withColumn(
        name, F.max(name).over(window)
    )


def _compute_hot_key_medians(rows: DataFrame) -> DataFrame:
    """Compute the median and MAD from amount frequencies, for groups too large to sort in one task."""
    amount_counts = materialize(rows.groupBy(*_ACCOUNT_SIDE_KEYS, "amount").count())
    group_stats = amount_counts.groupBy(*_ACCOUNT_SIDE_KEYS).agg(
        F.sum("count").alias("entries")
    )
    for value, name in (
        (col("amount"), "median_amount"),
        (_absolute_deviation(), "median_deviation"),
    ):
        value_counts = (
            join_summary(amount_counts, group_stats, _ACCOUNT_SIDE_KEYS)
            .groupBy(*group_stats.columns, value.alias(name))
            .agg(F.sum("count").alias("count"))
            .withColumn("position", cents(col(name)))
        )
        ranked = with_blockwise_running_aggregate(
            materialize(value_counts),
            _ACCOUNT_SIDE_KEYS,
            "position",
            F.sum,
            "count",
            "rank",
        )
        upper_half = ranked.filter(col("rank") >= _median_rank())
        group_stats = materialize(
            upper_half.groupBy(*group_stats.columns).agg(F.min(name).alias(name))
        )
    return join_summary(rows, group_stats, _ACCOUNT_SIDE_KEYS)
