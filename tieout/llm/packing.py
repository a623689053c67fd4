"""Pack documents into fixed-length training sequences using bulk-synchronous best-fit bin packing.

Each iteration sorts the unplaced pieces and the gaps (remaining capacity) of the open sequences together, by
descending size. A scan in that order assigns each piece to the nearest preceding free gap, which is the smallest
one it fits. Pieces competing for the same gap are assigned by rank, with the rest taking the next larger gaps.
Gap sizes are then updated, and the process repeats for the unmatched pieces.

The scan is equivalent to bracket matching, with gaps opening and pieces closing, so it needs no loop: a running
sum gives each row's nesting depth, and adjacent rows at the same depth are paired.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tieout.llm.frames import bigint_array_literal
from tieout.llm.tokens import tokenize_and_split
from tieout.operators.skew import join_summary, task_rows
from tieout.sources.workspace import materialize

_UNPLACED_CONDITION = "offset IS NULL"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Return the rows of :func:`tokenize_and_split`, each with a ``sequence_id`` and an ``offset`` in that sequence."""
    return best_fit(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def packed_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Build one training row per ``sequence_id``, with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Token ids stay in scratch space during packing and are shuffled only to assemble the final sequences.
    """
    pieces = materialize(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_token_id, with_ids=True)
    )
    join_keys = ["doc_id", "piece", "length", "content"]
    pieces = pieces.withColumn("content", xxhash64("ids"))
    placed = join_summary(
        best_fit(pieces.select(join_keys), capacity),
        pieces.dropDuplicates(join_keys),
        join_keys,
    )
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    output_exprs = [
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    ]
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr("sequence_id", *output_exprs)
    )


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` so no sequence's ``length`` exceeds ``capacity``.

    Existing columns with those two names are replaced, and all others are preserved. Ties are broken by a row
    hash, so the result does not depend on partitioning. Duplicate rows are placed individually.

    Raises:
        ValueError: A length is null or not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    null_bigint = lit(None).cast("bigint")
    # Each state row is an unplaced piece with its size, a sequence's gap with its size, or a newly placed piece.
    state = pieces.select(
        struct("*").alias("piece"),
        col("length").cast("bigint").alias("size"),
        null_bigint.alias("sequence_id"),
        null_bigint.alias("offset"),
    )
    states, n_sequences = [], 0
    while True:
        states.append(materialize(state))
        state = states[-1].filter(_UNPLACED_CONDITION).drop("offset")
        piece_hist, gap_hist = _histograms(state, capacity)
        if not piece_hist.any():
            break
        n_new = _min_new_sequences(piece_hist, gap_hist)
        new_gaps = pieces.sparkSession.range(
            n_sequences,
            n_sequences + n_new,
            1,
            math.ceil((n_new + 1) / task_rows(pieces)),
        )
        new_gaps = new_gaps.select(
            col("id").alias("sequence_id"), lit(capacity).alias("size")
        )
        n_sequences, gap_hist[capacity] = (
            n_sequences + n_new,
            gap_hist[capacity] + n_new,
        )
        state = _fill_gaps(
            _match_pieces_to_gaps(
                state.unionByName(new_gaps, allowMissingColumns=True),
                piece_hist,
                gap_hist,
            ),
            capacity,
        )
    return (
        reduce(DataFrame.union, states)
        .filter(f"NOT {_UNPLACED_CONDITION}")
        .select("piece.*", "sequence_id", "offset")
    )


def _histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Return the size histograms of the unplaced pieces and of the gaps."""
    size_col = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in (
        state.groupBy(col("piece").isNull(), size_col).count().collect()
    ):
        counts[int(is_gap), size] = count
    if counts[0, 0]:
        raise ValueError(f"{counts[0, 0]} lengths are not between 1 and {capacity}")
    return counts


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts[::-1].cumsum()[::-1]


def _min_new_sequences(piece_hist: np.ndarray, gap_hist: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences required, so none is opened unnecessarily.

    Pieces of at least a given size fit only in gaps of at least that size. The bound covers any shortfall
    in those gaps, measured both in tokens and in number of pieces.
    """
    capacity = len(piece_hist) - 1
    sizes = np.arange(len(piece_hist))
    token_bound = -(-_reverse_cumsum((piece_hist - gap_hist) * sizes).max() // capacity)
    pieces_at_least = _reverse_cumsum(piece_hist)
    gaps_at_least = _reverse_cumsum(gap_hist)
    count_bound = max(
        -(
            (gaps_at_least[size::size].sum() - pieces_at_least[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_hist)
    )
    return int(max(0, token_bound, count_bound))


def _match_pieces_to_gaps(
    state: DataFrame, piece_hist: np.ndarray, gap_hist: np.ndarray
) -> DataFrame:
    """Return each gap slot (``seat``) with its assigned ``piece``, if any, along with the unmatched pieces."""
    # A gap gets one slot for each time the longest piece fits, so it can take several pieces per iteration.
    max_length = int(np.flatnonzero(piece_hist)[-1])
    is_gap = col("sequence_id").isNotNull()
    n_slots = when(is_gap, greatest(floor(col("size") / max_length), lit(1))).otherwise(
        1
    )
    events = state.select(
        "*",
        explode(sequence(lit(1), n_slots)).alias("seat"),
        when(is_gap, 1).otherwise(-1).alias("change"),
        xxhash64("piece", "sequence_id").alias("draw"),
    )
    sort_keys = [desc("size"), desc("change"), "draw", "sequence_id", "seat", "piece"]

    slot_hist = gap_hist * np.maximum(np.arange(len(gap_hist)) // max_length, 1)
    events = events.withColumn(
        "range",
        _range_partition_id(
            np.column_stack([piece_hist, slot_hist]).ravel(), task_rows(state)
        ),
    )
    depth_deltas = dict(events.groupBy("range").agg(F.sum("change")).collect())
    start_depths = np.cumsum(
        [0, *(depth_deltas.get(range_id, 0) for range_id in range(max(depth_deltas)))]
    )
    range_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = (
        bigint_array_literal(start_depths)[col("range")]
        + F.sum("change").over(range_window)
        - is_gap.cast("int")
    )

    # These window partitions stay small: each depth has at most one piece and one gap slot of each size.
    depth_window = Window.partitionBy("depth").orderBy(*sort_keys[:2])
    return (
        events.withColumn("depth", depth)
        .select(
            when(is_gap, lead("piece").over(depth_window))
            .otherwise(col("piece"))
            .alias("piece"),
            lag("sequence_id").over(depth_window).alias("host"),
            "size",
            "sequence_id",
            "seat",
            "draw",
        )
        .filter("host IS NULL")
    )


def _range_partition_id(counts: np.ndarray, rows_per_range: int) -> Column:
    """Assign rows to balanced range partitions in sort order, splitting skewed sizes across partitions.

    ``counts`` interleaves the piece count and slot count for each size. Rows within each group are sorted
    by hash, so a row's rank in its group is estimated from that hash.
    """
    group_id = (2 * col("size") + (col("change") > 0).cast("int")).cast("int")
    quantile = shiftright("draw", 40) / 2**24 + 0.5
    rank = (
        bigint_array_literal(_reverse_cumsum(counts) - counts)[group_id]
        + quantile * bigint_array_literal(counts)[group_id]
    )
    return floor(rank / rows_per_range).cast("int")


def _fill_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: newly placed pieces, remaining gaps, and pieces that are still unplaced."""
    gap_window = Window.partitionBy("draw", "sequence_id").orderBy("seat")
    used_tokens = F.sum(coalesce(col("piece.length"), lit(0))).over(
        gap_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = matches.withColumns(
        {
            "left": col("size") - used_tokens,
            "is_last": lead("seat").over(gap_window).isNull(),
        }
    )
    return matches.selectExpr(f"""inline(array_compact(array(
            if(piece IS NOT NULL, struct(
                piece, size, sequence_id, if(sequence_id IS NULL, NULL, {capacity:d} - left - piece.length) AS offset
            ), NULL),
            if(sequence_id IS NOT NULL AND is_last AND left > 0, struct(
                NULL AS piece, left AS size, sequence_id, NULL AS offset
            ), NULL)
        )))""")
