"""Near-duplicate detection with SimHash fingerprints and multi-index hashing."""

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tieout.llm.frames import (
    Batches,
    bigint_array_literal,
    filter_by_verdict,
    map_batches,
    slice_batches,
    text_hash,
    select_texts,
)
from tieout.llm.words import (
    SPACE,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    normalize_texts,
)
from tieout.operators.graph import connected_components
from tieout.operators.skew import join_summary
from tieout.sources.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**17
_COMPARISON_BATCH_SIZE = 2**19
# Shuffling one probe costs about as much as comparing this many index entries.
_PROBE_COST = 30
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


class Segment(NamedTuple):
    """A contiguous range of fingerprint bits and the Hamming radius used to probe the index for it."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the Hamming ball as XOR masks, each flipping at most ``radius`` of the segment's bits."""
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]


def plan_segments(fingerprint_count: int, max_distance: int) -> list[Segment]:
    """Choose the cheapest segmentation of the 64 bits that finds every pair within ``max_distance``.

    ``radius + 1`` sums to ``max_distance + 1`` across segments, so a pair outside every Hamming ball must exceed
    ``max_distance``. Fewer, wider segments need more probes but yield fewer false positives, which pays off as the
    corpus grows. The choice affects only performance, not the result.
    """

    def build_segments(num_segments: int) -> list[Segment]:
        widths, budgets = (
            [len(range(i, total, num_segments)) for i in range(num_segments)]
            for total in (64, max_distance + 1)
        )
        return [
            Segment(sum(widths[:i]), widths[i], budgets[i] - 1)
            for i in range(num_segments)
            if budgets[i]
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(width, num_flips) * (_PROBE_COST + fingerprint_count / 2**width)
            for _, width, radius in segments
            for num_flips in range(radius + 1)
        )

    return min(
        (
            build_segments(num_segments)
            for num_segments in range(2, max(max_distance // 2, 1) + 2)
        ),
        key=estimate_cost,
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash (``bits``) for each row.

    Texts are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting repeats. A text shorter than ``shingle_words`` is a single shingle; a text
    with no words has fingerprint zero.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "bits", pa.array(_simhash(batch["text"], shingle_words))
            )

    return map_batches(
        select_texts(docs, text_hash()),
        fingerprint_batches,
        "doc_id bigint, text_hash bigint, bits bigint",
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = normalize_texts(texts)
    word_ends = np.flatnonzero(data == SPACE)
    word_offsets = np.searchsorted(word_ends, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    row_ids = offsets_to_segment_ids(counts_to_offsets(shingle_counts))
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    starts = np.concatenate([[0], word_ends + 1])[first_words]
    ends = word_ends[first_words + np.minimum(word_counts, shingle_words)[row_ids] - 1]

    text_bytes = data.tobytes()
    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk_start in range(0, len(row_ids), _SHINGLE_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(text_bytes[start:end], _SEED) for start, end in spans],
            "<u8",
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                row_ids[chunk] * 256 + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority_bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def build_hamming_edges(
    distinct_fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    bucket_size: int = 512,
) -> DataFrame:
    """Build edges (``a``, ``b``) spanning the connected components of ``bits`` at Hamming distance <= ``max_distance``.

    Fingerprints are bucketed by the value of each segment, and every bucket probes the Hamming ball around
    its value. Skewed buckets are salted into parts of about ``bucket_size``, which are compared in separate
    tasks. Each task emits a spanning forest of its verified matches instead of all pairs.
    """
    segment_values = [
        shiftrightunsigned("bits", shift).bitwiseAND(2**width - 1)
        for shift, width, _ in segments
    ]
    entries = distinct_fingerprints.select(
        "bits", posexplode(array(*segment_values)).alias("segment", "value")
    )
    skewed_buckets = materialize(
        entries.groupBy("segment", "value").count().filter(col("count") > bucket_size)
    )
    salt = coalesce(pmod(xxhash64("bits"), ceil(col("count") / bucket_size)), lit(0))
    buckets = materialize(
        entries.join(skewed_buckets, ["segment", "value"], "left")
        .groupBy("segment", "value", salt.alias("part"))
        .agg(
            collect_list("bits").alias("members"),
            bit_and("bits").alias("all"),
            bit_or("bits").alias("any"),
        )
    )

    probe_masks = array(*[bigint_array_literal(segment.ball()) for segment in segments])
    probes = (
        buckets.select("*", explode(probe_masks[col("segment")]).alias("flips"))
        .withColumn("sought", col("value").bitwiseXOR(col("flips")))
        .filter("sought >= value")
    )
    # Join each pair of buckets once, pruning pairs whose Hamming distance lower bound exceeds max_distance.
    join_condition = expr(f"""
        probe.segment = cell.segment AND probe.sought = cell.value
        AND (flips != 0 OR probe.part < cell.part OR (probe.part = cell.part AND cell.all != cell.any))
        AND bit_count((probe.all & ~cell.any) | (cell.all & ~probe.any)) <= {max_distance:d}
    """)
    candidates = probes.alias("probe").join(
        buckets.alias("cell").hint("shuffle_hash"), join_condition
    )
    bucket_pairs = candidates.selectExpr(
        "probe.members AS near", "cell.members AS far"
    ).repartition("near", "far")

    def verify_candidates(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in _candidate_pairs(batch["near"], batch["far"]):
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield _spanning_forest(left[is_match], right[is_match])

    return map_batches(bucket_pairs, verify_candidates, "a bigint, b bigint")


def _candidate_pairs(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross product of the fingerprints in each bucket pair, in chunks of bounded size."""
    left_bits = left.flatten().to_numpy()
    right_bits = right.flatten().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    pair_ids = offsets_to_segment_ids(
        counts_to_offsets(left.value_lengths().to_numpy())
    )
    right_starts = counts_to_offsets(right_sizes)[pair_ids]
    candidate_counts = right_sizes[pair_ids]
    split_points = (
        np.flatnonzero(np.diff(candidate_counts.cumsum() // _COMPARISON_BATCH_SIZE)) + 1
    )
    for chunk in np.split(np.arange(len(pair_ids)), split_points):
        yield np.repeat(left_bits[chunk], candidate_counts[chunk]), right_bits[
            concat_ranges(right_starts[chunk], candidate_counts[chunk])
        ]


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one edge per non-root node, linking it to the smallest node in its connected component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest
    id in the component) and ``text_hash``. Fingerprints are deduplicated before the search.

    Texts with no words have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_hamming_edges(
        distinct_fingerprints,
        plan_segments(distinct_fingerprints.count(), max_distance),
        max_distance,
        bucket_size,
    )
    roots = connected_components(edges).withColumnRenamed("node", "bits")
    component_ids = (
        distinct_fingerprints.join(roots, "bits")
        .groupBy("root")
        .agg(F.min("first_id").alias("name"))
    )
    components = distinct_fingerprints.join(
        join_summary(roots, component_ids, ["root"]), "bits", "left"
    ).select("bits", coalesce("name", "first_id").alias("component_id"))
    fingerprint_hex = lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return join_summary(fingerprints, components, ["bits"]).select(
        "doc_id", fingerprint_hex, "component_id", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """The document with the smallest id of each :func:`near_duplicates` group, under the rules of :func:`keep_only`."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_by_verdict(
        docs, groups, col("doc_id").eqNullSafe(col("component_id"))
    )
