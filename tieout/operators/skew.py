"""Joins and running aggregates that stay parallel on heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, pmod, shiftright, xxhash64

TASK_ROWS_SETTING = "spark.tieout.taskRows"
_DEFAULT_TASK_ROWS = 500_000
_BUCKETS = 2**15

# A 64-bit sort key is split into 20, 22 and 22 bits, so no window partition exceeds 2**22 rows of a group.
_BLOCK_BITS = (20, 22)

Aggregate = Callable[[str], Column]


def task_rows(df: DataFrame) -> int:
    """Return the per-task row limit for a single group. It affects performance, never results."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to ``row_count`` rows by key, targeting at most :func:`task_rows` rows per partition.

    Adaptive query execution sizes partitions by compressed bytes, a poor estimate of the memory chained sorts use.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-row_count // task_rows(df))
    )
    return df.repartition(num_partitions, *keys)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a one-row-per-key summary to its detail rows using null-safe equality.

    Adaptive query execution splits a hot key only when both sides of a join come straight from a shuffle,
    and a summary just aggregated by the join keys would reuse its existing partitioning. Null-safe keys hash
    differently, so the summary is shuffled again: Spark then knows its true size and can either
    broadcast it or split the hot key.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(summary_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into groups that fit in one task each and groups in hot buckets (``None`` if there are none).

    One pass counts the rows in a fixed number of hash buckets, which keeps the shuffle small regardless of key
    cardinality. A bucket is hot if it exceeds both :func:`task_rows` and four times its fair share.
    """
    bucket = pmod(xxhash64(*keys), _BUCKETS)
    bucket_sizes = dict(
        df.groupBy(bucket).count().filter(col("count") > task_rows(df)).collect()
    )
    fair_share = sum(bucket_sizes.values()) / _BUCKETS
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > 4 * fair_share
    ]
    return (
        (df.filter(~bucket.isin(hot_buckets)), df.filter(bucket.isin(hot_buckets)))
        if hot_buckets
        else (df, None)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Aggregate,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the aggregate of ``value_col`` over a group's rows up to and including the current row.

    ``order_col`` must be a non-null bigint that is unique within its group, and ``agg_func`` must be able to
    merge its own partial results, like ``sum``, ``min`` or ``max``. The input is scanned more than
    once, so materialize it first if it is expensive to compute.
    """
    regular_df, hot_df = split_hot_groups(df, keys)
    result_df = _accumulate(
        regular_df,
        keys,
        order_col,
        agg_func,
        value_col,
        output_col,
        (),
        Window.currentRow,
    )
    if hot_df is None:
        return result_df
    return result_df.unionByName(
        with_blockwise_running_aggregate(
            hot_df, keys, order_col, agg_func, value_col, output_col
        )
    )


def with_blockwise_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Aggregate,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute :func:`with_running_aggregate` for groups of any size, processing blocks of ``order_col`` in parallel."""
    return _accumulate(
        df,
        keys,
        order_col,
        agg_func,
        value_col,
        output_col,
        _BLOCK_BITS,
        Window.currentRow,
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Aggregate,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int],
    frame_end: int,
) -> DataFrame:
    window = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
    if not block_bits:
        return df.withColumn(
            output_col, agg_func(value_col).over(window.partitionBy(*keys))
        )

    block_col = f"_block_{len(block_bits)}"
    df = df.withColumn(block_col, shiftright(order_col, block_bits[0]))
    blocks_df = df.groupBy(*keys, block_col).agg(agg_func(value_col).alias(value_col))
    prefix_df = _accumulate(
        blocks_df, keys, block_col, agg_func, value_col, output_col, block_bits[1:], -1
    )
    # Seed each block with a row holding the aggregate of all preceding blocks. Its null sort key places it first.
    seeds_df = prefix_df.select(*keys, block_col, col(output_col).alias(value_col))
    return (
        df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(
            output_col, agg_func(value_col).over(window.partitionBy(*keys, block_col))
        )
        .filter(col(order_col).isNotNull())
        .drop(block_col)
    )
