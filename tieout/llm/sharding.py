"""K-d tree partitioning of a corpus into shards of nearly equal byte size and similar metadata."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tieout.llm.frames import bigint_array_literal, text_hash, select_texts
from tieout.operators.skew import join_summary, task_rows
from tieout.sources.workspace import materialize

MAX_SHARDS = 2**18

# A position along a dimension packs three bit fields, most significant first: the metadata value, a text
# hash, and a salt that distinguishes duplicates. The last two are tie-breakers, so equal values can be split.
_VALUE_BITS, _TEXT_BITS, _COPY_BITS = 18, 24, 20
_TIEBREAK_BITS = _TEXT_BITS + _COPY_BITS
_HISTOGRAM_BINS = 4096
_MIN_SUBPARTITIONS = 64


class Split(NamedTuple):
    """A node split: rows whose position along ``dimension`` is at least ``cut`` go to child node ``right``."""

    dimension: int
    cut: int
    right: int


class _MedianSearch(NamedTuple):
    """The position range containing a node's weighted median, and the bytes the left child still needs from it."""

    dimension: int
    low: int
    high: int
    wanted: int


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: int | None = None,
    shards: int | None = None,
    max_group_fraction: float = 0.02,
) -> DataFrame:
    """Assign documents to shards by splitting each node at the weighted median of its widest dimension.

    Pass either ``target_bytes`` per shard or the number of ``shards``, in which case the target is the corpus size
    divided by that number. A node with an odd number of leaves is split proportionally. Numeric dimensions are
    min-max scaled and keep their order; all others are treated as categorical, with equal values clustered together.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (text length in bytes plus one), ``text_crc32``,
    ``shard``, and ``slot`` (a contiguous index in the shard's shuffled order).

    Duplicate texts use their group's minimum metadata values, so they share a shard. To keep shards balanced,
    a duplicate group larger than ``max_group_fraction`` of the target may be split. Null, NaN and infinite
    metadata sort first. Duplicate rows share a shard but get separate slots. Some shards may be empty
    if there are very few texts or the texts are very long.
    A null text has size 1, null ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or shards"
        )
    value_cols = [f"value_{index}" for index in range(len(dimensions))]
    metrics = materialize(_compute_document_metrics(docs, dimensions, value_cols))
    stats = metrics.agg(
        F.count("*").alias("rows"),
        coalesce(F.sum("size"), lit(0)).alias("bytes"),
        *[array(F.min(name), F.max(name)).alias(name) for name in value_cols],
    ).first()
    num_leaves = (
        max(1, math.ceil(stats["bytes"] / target_bytes)) if shards is None else shards
    )
    if not 1 <= num_leaves <= MAX_SHARDS:
        raise ValueError(f"a tree has 1 to {MAX_SHARDS} leaves, not {num_leaves}")
    points = materialize(
        _with_positions(
            metrics, value_cols, stats, max_group_fraction * stats["bytes"] / num_leaves
        )
    )

    # A node's id is the index of its first leaf, so a left child inherits its parent's id.
    points, leaf_counts = points.withColumn("shard", lit(0)), {0: num_leaves}
    while leaf_counts := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        splits = _median_splits(points, leaf_counts, len(value_cols), num_leaves)
        dimension, threshold, right_child = _lookup_by_node(
            splits, Split(0, 2**63 - 1, 0), num_leaves
        )
        goes_right = col("position")[dimension.cast("int")] >= threshold
        points = points.withColumn(
            "shard", when(goes_right, right_child.cast("int")).otherwise(col("shard"))
        )
        left_counts = {node: leaf_counts[node] // 2 for node in splits}
        leaf_counts = left_counts | {
            split.right: leaf_counts[node] - left_counts[node]
            for node, split in splits.items()
        }

    num_subpartitions = _MIN_SUBPARTITIONS * math.ceil(
        (stats["rows"] + 1) / num_leaves / task_rows(docs)
    )
    return _with_shard_row_numbers(points.drop("position"), num_subpartitions).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    output_dir: str,
    rows_per_file: int = 100_000,
) -> None:
    """Write ``slot`` and ``document`` to ``shard=N`` partitions in a new ``output_dir``. Ids must be unique."""
    file_assignments = assignments.select(
        "doc_id", "shard", "slot", floor(col("slot") / rows_per_file).alias("part")
    )
    assigned_docs = join_summary(
        docs.select("doc_id", struct("*").alias("document")),
        file_assignments,
        ["doc_id"],
    ).drop("doc_id")
    sorted_docs = assigned_docs.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_docs.write.partitionBy("shard", "part").parquet(output_dir)


def _compute_document_metrics(
    docs: DataFrame, dimensions: Sequence[str | Column], value_cols: list[str]
) -> DataFrame:
    """Compute each document's size, checksums and one numeric value per dimension."""
    columns = [
        col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    texts = select_texts(
        docs, *[column.alias(name) for column, name in zip(columns, value_cols)]
    )

    def to_numeric(name: str) -> Column:
        if isinstance(texts.schema[name].dataType, NumericType):
            return when(
                F.abs(col(name).cast("double")) < math.inf, col(name).cast("double")
            )
        return when(col(name).isNotNull(), xxhash64(name).cast("double"))

    return texts.select(
        "doc_id",
        (octet_length("text").cast("bigint") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        text_hash(),
        *[to_numeric(name).alias(name) for name in value_cols],
    )


def _with_positions(
    metrics: DataFrame, value_cols: list[str], value_ranges: Row, max_group_bytes: float
) -> DataFrame:
    """Compute each row's ``position``, an array with one coordinate per dimension."""
    groups = metrics.groupBy("text_hash").agg(
        F.sum("size").alias("together"),
        *[F.min(name).alias(name) for name in value_cols],
    )
    salt = when(
        col("together") > max_group_bytes, pmod(xxhash64("doc_id"), 2**_COPY_BITS)
    ).otherwise(0)
    tie_breaker = shiftleft(pmod("text_hash", 2**_TEXT_BITS), _COPY_BITS) + salt

    def encode_position(name: str) -> Column:
        low, high = (value or 0.0 for value in value_ranges[name])
        quantized = 1 + floor(
            (col(name) - low) / (high - low or 1.0) * (2**_VALUE_BITS - 2)
        )
        return shiftleft(coalesce(quantized, lit(0)), _TIEBREAK_BITS) + tie_breaker

    return join_summary(metrics.drop(*value_cols), groups, ["text_hash"]).select(
        "doc_id",
        "size",
        "text_crc32",
        array(*map(encode_position, value_cols)).alias("position"),
    )


def _median_splits(
    points: DataFrame, leaf_counts: dict[int, int], num_dimensions: int, num_leaves: int
) -> dict[int, Split]:
    """Find the exact weighted median split of all non-empty nodes at once.

    Each pass builds a fixed-size histogram of bytes over the remaining range, then narrows the range to the bin
    containing the median. Only the bins are sorted, and only one row per node is collected to the driver.
    """
    coordinates = [col("position")[index] for index in range(num_dimensions)]
    bounding_boxes = points.groupBy("shard").agg(
        F.sum("size"), array(*map(F.min, coordinates)), array(*map(F.max, coordinates))
    )
    searches, splits = {}, {}
    for node, size, lows, highs in bounding_boxes.collect():
        if node in leaf_counts:
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in zip(lows, highs)
            ]
            widest_dim = widths.index(max(widths))
            searches[node] = _MedianSearch(
                widest_dim,
                lows[widest_dim],
                highs[widest_dim],
                size * (leaf_counts[node] // 2) // leaf_counts[node],
            )

    while searches:
        dimension, low, high, needed_bytes = _lookup_by_node(
            searches, _MedianSearch(0, 0, -1, 0), num_leaves
        )
        search_cols = {
            "at": col("position")[dimension.cast("int")],
            "low": low,
            "high": high,
        }
        bin_index = expr(
            f"if(at BETWEEN low AND high, (at - low) div ((high - low) div {_HISTOGRAM_BINS} + 1), -1)"
        )
        histogram = (
            points.withColumns(search_cols)
            .groupBy("shard", bin_index)
            .agg(
                F.sum("size").alias("bytes"),
                F.min("at").alias("first"),
                F.max("at").alias("last"),
            )
            .filter(col("first").between(low, high))
            .withColumn(
                "through",
                F.sum("bytes").over(Window.partitionBy("shard").orderBy("first")),
            )
            .withColumn("wanted", needed_bytes - col("through") + col("bytes"))
        )
        median_bins = histogram.filter("wanted >= 0 AND wanted < bytes").select(
            "shard", "bytes", "first", "last", "wanted"
        )
        next_searches = {}
        for node, size, bin_min, bin_max, remaining_bytes in median_bins.collect():
            if bin_min < bin_max:
                next_searches[node] = _MedianSearch(
                    searches[node].dimension, bin_min, bin_max, remaining_bytes
                )
            else:
                splits[node] = Split(
                    searches[node].dimension,
                    bin_min + (2 * remaining_bytes >= size),
                    node + leaf_counts[node] // 2,
                )
        searches = next_searches
    return splits


def _lookup_by_node(
    values_by_node: dict[int, tuple], default: tuple, num_leaves: int
) -> list[Column]:
    """Return one column per tuple field, looked up by each row's current node."""
    fields = zip(*(values_by_node.get(node, default) for node in range(num_leaves)))
    return [bigint_array_literal(field)[col("shard")] for field in fields]


def _with_shard_row_numbers(points: DataFrame, num_subpartitions: int) -> DataFrame:
    """Number the rows in each shard. Subpartitions are numbered in parallel, so no task sorts a whole shard."""
    shuffle_key = xxhash64("doc_id", "text_crc32")
    points = materialize(
        points.withColumn("lane", pmod(shuffle_key, lit(num_subpartitions)))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets = (
        points.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", preceding_rows.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy(shuffle_key, "doc_id", "size")
    )
    return points.join(offsets, ["shard", "lane"]).withColumn(
        "slot", col("start") + row_number - 1
    )
