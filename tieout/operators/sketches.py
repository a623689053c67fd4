"""Workload profiling that shuffles mergeable sketches or counts instead of raw rows."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    lower,
    percentile_approx,
    pmod,
    rtrim,
    struct,
    when,
    xxhash64,
)

from tieout.functions.dates import (
    day_range,
    truncate_to_month,
    posting_day,
    seconds_between,
)
from tieout.functions.money import zero_if_null
from tieout.functions.windows import so_far
from tieout.rules import Rules
from tieout.sources import schemas
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_BUCKETS_PER_LABEL = 16


def _quantiles(column: Column | str) -> Column:
    return percentile_approx(column, list(_QUANTILES.values()), _QUANTILE_ACCURACY)


def approx_active_accounts(
    entries_df: DataFrame, rules: Rules, window_days: int = 30
) -> DataFrame:
    """Count entries and estimate distinct account IDs over the rolling window ending on each day."""
    start = lit(rules.active_since)
    end = lit(rules.as_of)
    lookback_start = rules.active_since - timedelta(days=window_days - 1)
    daily_df = (
        entries_df.filter(
            col("account_id").isNotNull()
            & posting_day().between(lookback_start, rules.as_of)
        )
        .groupBy(posting_day().alias("posted_on"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("account_id", _HLL_PRECISION).alias("ids"),
        )
    )
    window_ends = day_range(
        greatest("posted_on", start), least(date_add("posted_on", window_days - 1), end)
    )
    calendar_df = entries_df.sparkSession.tvf.explode(day_range(start, end)).toDF("day")
    return (
        daily_df.withColumn("day", explode(window_ends))
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            zero_if_null(F.sum("entries")).alias("entries"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("active_accounts"),
        )
    )


def approx_difference_quantiles(differences_df: DataFrame) -> DataFrame:
    """Count each day's unmatched accounts and estimate the median, p90 and p99 of their absolute differences.

    The sketch uses doubles, which lose cent precision for very large amounts. A second pass maps each
    estimate back to an exact amount in the data, choosing by rank among those that cast to the same double.
    """
    abs_diffs_df = differences_df.filter("NOT matched").select(
        "day", F.abs("difference").alias("size")
    )
    abs_diff = col("size")
    estimates = col("estimates")
    abs_diff_double = abs_diff.cast("double")
    # Small enough to broadcast: one row per day of the period.
    estimates_df = broadcast(
        abs_diffs_df.groupBy("day").agg(_quantiles(abs_diff_double).alias("estimates"))
    )
    bucket = sum(
        (abs_diff_double > estimates[index]).cast("int")
        for index in range(len(_QUANTILES))
    )
    # Amounts between two estimates are aggregated into one row, since only their count is needed.
    histogram_df = (
        abs_diffs_df.join(estimates_df, "day")
        .groupBy(
            "day",
            estimates,
            bucket,
            when(array_contains(estimates, abs_diff_double), abs_diff),
        )
        .agg(F.min(abs_diff).alias("size"), count("*").alias("count"))
        .withColumn("rank", F.sum("count").over(so_far(["day"], abs_diff)))
        .groupBy("day", estimates)
        .agg(
            F.max("rank").alias("unmatched_accounts"),
            collect_list(struct(abs_diff, "rank")).alias("amounts"),
        )
    )

    def resolve_amount(index: int, quantile: float) -> Column:
        candidates = F.filter(
            "amounts", lambda row: row["size"].cast("double") == estimates[index]
        )
        at_or_above_rank = F.filter(
            candidates, lambda row: row["rank"] >= quantile * col("unmatched_accounts")
        )
        return coalesce(array_min(at_or_above_rank), array_max(candidates))["size"]

    quantile_cols = [
        resolve_amount(index, quantile).alias(name)
        for index, (name, quantile) in enumerate(_QUANTILES.items())
    ]
    return histogram_df.select("day", "unmatched_accounts", *quantile_cols)


def approx_arrival_delays(books: Books) -> DataFrame:
    """Estimate the median, p90 and p99 delay in seconds from posting to arrival, per source and posting month."""
    sources = (
        (schemas.LEDGER_ENTRIES, "recorded_at"),
        (schemas.STATEMENT_LINES, "loaded_at"),
        (schemas.MANUAL_BALANCES, "loaded_at"),
    )
    delay_dfs = [
        books.table(schema)
        .dropna(subset=["posted_at", arrival_col])
        .groupBy(truncate_to_month(posting_day()).alias("month"))
        .agg(
            lit(schema.name).alias("source"),
            count("*").alias("row_count"),
            _quantiles(seconds_between(col("posted_at"), col(arrival_col))).alias(
                "delays"
            ),
        )
        for schema, arrival_col in sources
    ]
    quantile_cols = [
        col("delays")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return reduce(DataFrame.unionByName, delay_dfs).select(
        "source", "month", "row_count", *quantile_cols
    )


def frequent_line_types(lines_df: DataFrame, one_in_n: int = 5000) -> DataFrame:
    """Return the lowercased, right-trimmed line type labels with a frequency of at least ``1 / one_in_n``.

    Free text has high cardinality, so counting every label would shuffle the whole column. A first pass counts
    a fixed number of hash buckets instead. A frequent label must be in a frequent bucket, of which there
    are at most ``one_in_n``, and a second pass computes exact counts for the labels in those buckets.
    """
    labels_df = lines_df.filter("line_type IS NOT NULL").select(
        lower(rtrim("line_type")).alias("label")
    )
    labels_df = labels_df.withColumn(
        "bucket", pmod(xxhash64("label"), _BUCKETS_PER_LABEL * one_in_n)
    )
    buckets_df = materialize(labels_df.groupBy("bucket").count())
    total = buckets_df.agg(zero_if_null(F.sum("count"))).first()[0]
    candidates_df = labels_df.join(
        broadcast(buckets_df.filter(col("count") * one_in_n >= total)),
        "bucket",
        "left_semi",
    )
    label_counts_df = candidates_df.groupBy("label").agg(count("*").alias("line_count"))
    return label_counts_df.filter(col("line_count") * one_in_n >= total)
