"""Score texts with an online logistic context mixing model.

Each text is encoded as a sequence of binary decisions. Three predictors produce a logit for every decision from
exact counts of what followed their context in the training texts. The contexts are the last four bytes, the
current word prefix, and that prefix with the previous word. A gated mixer combines the logits, selecting a weight
set based on which predictors are confident. An adaptive probability map (APM) then refines the mixed logit.

Counts are aggregated per context over the whole training corpus, so the model grows with the corpus. Small models
are broadcast and large ones are joined. The mixer and APM are reset for each text and updated online from its
preceding bytes, so a score is a true log probability that is independent of the other scored texts and of how the
rows are partitioned.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tieout.llm.event_counts import (
    Chains,
    EventCounts,
    PhraseCounts,
    concat_by_phrase,
    map_groups,
    rows_of,
    shard_bounds,
    strings_in,
)
from tieout.llm.frames import (
    Batches,
    broadcast_keys,
    map_batches,
    slice_batches,
    sum_over_tasks,
    select_texts,
)
from tieout.llm.phrases import (
    END_MARKER,
    HISTORY_BYTES,
    PAIR_BITS,
    PAIR_MASK,
    Layout,
    Phrases,
    strings_to_buffers,
    events_of,
    strings_from_buffers,
    tree_byte_pairs_at,
)
from tieout.llm.words import counts_to_offsets, normalize_texts
from tieout.sources.workspace import materialize, eager_shuffle_cleanup

_TREE_BITS = PAIR_BITS - 8
_SLICE_BYTES, _CODED_AT_ONCE = 2**22, 2**18
_WAVES = 3
_COSTS = "doc_id bigint, coded_bytes bigint, bits double"
_FIRST_BLOCK, _LARGEST_BLOCK = 32, 2048

# A table entry is a logit quantized in units of 1/16. Its lowest bit is a confidence flag (count >= _SURE_COUNT).
_LOGIT_UNIT = 1 / 16
_SURE_COUNT = 3
# Initial weights, indexed by gate (which word contexts are confident: neither, first, second, both) and predictor.
_START_WEIGHTS = np.array(
    [[1.0, 0.2, 0.1], [0.6, 0.5, 0.1], [1.0, 0.2, 0.1], [0.6, 0.5, 0.1]]
)
_MIXER_INERTIA, _MAP_INERTIA = 150.0, 40.0
_MAP_CELLS = 16


class DecisionTrees(NamedTuple):
    """Huffman trees for the next byte, selected by a hash of the previous two bytes.

    A byte takes fewer than three decisions on average instead of eight. The path for a (tree, byte) pair is
    ``depths[pair]`` consecutive ``steps`` starting at ``starts[pair]``. Each step is encoded as ``2 * node + branch``.
    """

    starts: np.ndarray
    depths: np.ndarray
    steps: np.ndarray

    @classmethod
    def from_counts(cls, pair_counts: np.ndarray) -> Self:
        """Build trees with a path for every byte, including unseen ones. Trees with equal counts share their steps."""
        unique_rows = {row.tobytes(): row for row in pair_counts}
        key_to_id = {key: index for index, key in enumerate(unique_rows)}
        tree_ids = np.array([key_to_id[row.tobytes()] for row in pair_counts])
        chunks = np.array_split(
            np.array(list(unique_rows.values()), np.float64),
            -(-len(unique_rows) // 128),
        )
        depths, steps = map(np.concatenate, zip(*map(_huffman_paths, chunks)))
        offsets = counts_to_offsets(depths.ravel())
        paths = (256 * tree_ids[:, None] + np.arange(256)).astype(np.int32).ravel()
        return cls(
            offsets.take(paths).astype(np.int32),
            depths.take(paths).astype(np.uint8),
            steps,
        )

    def walk(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair index and step of every decision on the paths of ``pairs``."""
        offsets = counts_to_offsets(self.depths.take(pairs))
        pair_idx = np.zeros(offsets[-1], np.int64)
        pair_idx[offsets[1:-1]] = 1
        pair_idx = pair_idx.cumsum()
        return pair_idx, self.steps.take(
            (self.starts.take(pairs) - offsets[:-1]).take(pair_idx)
            + np.arange(offsets[-1])
        )


def _huffman_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a batch of Huffman trees and return each byte's depth per tree and the concatenated path steps."""
    trees = np.arange(len(counts))
    weights = counts + 0.01
    # Bytes use indices 0 to 255 and node n uses index 256 + n. The step into the root (node 0) is -1.
    roots = np.tile(np.arange(256), (len(counts), 1))
    step_into = np.full((len(counts), 511), -1, np.int16)
    for node in reversed(range(255)):
        merged_weight = 0
        for branch in range(2):
            min_idx = weights.argmin(axis=1)
            step_into[trees, roots[trees, min_idx]] = 2 * node + branch
            merged_weight, weights[trees, min_idx] = (
                merged_weight + weights[trees, min_idx],
                np.inf,
            )
        weights[trees, min_idx], roots[trees, min_idx] = merged_weight, 256 + node

    steps_to_root = [step_into[:, :256]]
    while (steps_to_root[-1] > 1).any():
        steps_to_root.append(
            np.take_along_axis(
                step_into, 256 + (steps_to_root[-1].clip(0) >> 1), axis=1
            )
        )
    paths = np.stack(steps_to_root[::-1], axis=2)
    return (paths >= 0).sum(axis=2), paths[paths >= 0]


def _extract_pairs(events: np.ndarray) -> np.ndarray:
    return (events & PAIR_MASK).astype(np.int64)


def _orient_to_taken_branch(entries: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Convert entries for branch 1 to entries for the taken branch (which compress better), or vice versa."""
    confident = entries & 1
    return (entries - confident) * (2 * (steps & 1).astype(np.int8) - 1) + confident


def _event_entries(trees: DecisionTrees, chains: Chains) -> pa.Array:
    """Return the table entries for each requested event chain, oriented to the branches it takes."""
    sizes = np.diff(
        counts_to_offsets(trees.depths.take(chains.pairs)).take(chains.offsets)
    )
    offsets = counts_to_offsets(sizes * chains.wanted)
    requested = np.flatnonzero(chains.wanted)
    # Most contexts have only one distinct next byte, so all decisions for that byte have the same counts.
    entries = np.repeat(
        _table_entries(0, chains.counts.take(requested)), sizes.take(requested)
    )
    is_shared = np.bincount(chains.contexts) > 1
    in_shared = is_shared.take(chains.contexts)
    num_shared = np.count_nonzero(is_shared)
    requested_shared = np.flatnonzero(in_shared & chains.wanted)
    shared_chains = np.append(
        requested_shared, np.flatnonzero(in_shared & ~chains.wanted)
    )
    pairs = chains.pairs.take(chains.offsets.take(shared_chains))
    pair_idx, steps = trees.walk(pairs)

    # Use the index of one decision per (context, node) as the group id to avoid a sort.
    context_idx = (is_shared.cumsum() - 1).take(chains.contexts.take(shared_chains))
    nodes, decisions = (steps >> 1).astype(np.int64) * num_shared + context_idx.take(
        pair_idx
    ), np.arange(len(steps))
    group_ids = np.empty(255 * num_shared, np.int32)
    group_ids[nodes] = decisions.astype(np.int32)
    taken = (2 * group_ids.take(nodes) + (steps & 1)).astype(np.int64)
    branch_counts = np.bincount(
        taken, chains.counts.take(shared_chains).take(pair_idx), 2 * len(steps)
    )
    path_offsets = counts_to_offsets(trees.depths.take(pairs[: len(requested_shared)]))
    decisions, pair_idx, taken = (
        array[: path_offsets[-1]] for array in (decisions, pair_idx, taken)
    )
    positions = decisions + (offsets.take(requested_shared) - path_offsets[:-1]).take(
        pair_idx
    )
    entries[positions] = _table_entries(
        branch_counts.take(taken ^ 1), branch_counts.take(taken)
    )
    return strings_from_buffers(entries, offsets)


class ContextTable(NamedTuple):
    """Lookup table of ``entries`` for tree nodes seen in the sorted ``contexts``. A cell packs (context index, node)."""

    trees: DecisionTrees
    contexts: np.ndarray
    cells: np.ndarray
    entries: np.ndarray

    @classmethod
    def from_counts(
        cls, trees: DecisionTrees, events: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Build the table from distinct events and their counts."""
        contexts, context_idx = np.unique(events >> 8, return_inverse=True)
        event_idx, steps = trees.walk(_extract_pairs(events))
        cells, cell_idx = np.unique(
            context_idx.take(event_idx) << 8 | steps >> 1, return_inverse=True
        )
        branch_counts = np.bincount(
            2 * cell_idx + (steps & 1), counts.take(event_idx), 2 * len(cells)
        )
        return cls(
            trees,
            contexts,
            cells,
            _table_entries(branch_counts[0::2], branch_counts[1::2]),
        )

    def look_up(self, events: np.ndarray) -> np.ndarray:
        """Return the entry for every decision of ``events`` in order, or zero for those unseen in training."""
        event_idx, steps = self.trees.walk(_extract_pairs(events))
        if not len(self.cells):
            return np.zeros(len(steps), np.int8)
        context_idx = np.searchsorted(self.contexts, events >> 8)
        context_idx[self.contexts.take(context_idx, mode="clip") != events >> 8] = -1
        cells = context_idx.take(event_idx) << 8 | steps >> 1
        cell_idx = np.searchsorted(self.cells, cells)
        return self.entries.take(cell_idx, mode="clip") * (
            self.cells.take(cell_idx, mode="clip") == cells
        )


@dataclass(frozen=True)
class MixingModel:
    """Decision trees and counts for all predictors. Small models also hold the counts in an in-memory ``table``.

    ``texts`` is the training data, and ``bundles`` holds the materialized batches it was counted in.
    """

    trees: DecisionTrees
    counts: EventCounts
    table: ContextTable | None
    texts: DataFrame
    bundles: DataFrame


class _TextStream(NamedTuple):
    """Single-spaced texts padded with end markers. Text ``i`` starts at ``starts[i]`` and includes one end marker."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = normalize_texts(texts)
        starts = offsets[:-1] + HISTORY_BYTES * np.arange(1, len(offsets))
        return cls(
            np.insert(data, np.repeat(offsets, HISTORY_BYTES), END_MARKER),
            starts,
            np.diff(offsets) + 1,
        )

    def coded(self) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a text."""
        mask = self.data != END_MARKER
        mask[self.starts + self.lengths - 1] = True
        return mask


def train_mixing_model(docs: DataFrame) -> MixingModel:
    """Train a model by counting every byte of every text in ``docs`` under each predictor's context.

    Counts are never pruned or merged to save space. They are collected to the driver only if the distinct phrases
    predict at most ``spark.tieout.broadcastKeys`` bytes. Empty input gives a uniform model at eight bits per byte.
    """
    texts = select_texts(docs)

    def count_pairs(batches: Batches) -> np.ndarray:
        counts = np.zeros(2**PAIR_BITS)
        for stream in _iter_streams(batches, _CODED_AT_ONCE):
            np.add.at(
                counts,
                tree_byte_pairs_at(stream.data, np.flatnonzero(stream.coded())),
                1.0,
            )
        return counts

    def extract_phrases(batches: Batches) -> Iterator[pa.Array]:
        return (
            Phrases(stream.data).strings
            for stream in _iter_streams(batches, _SLICE_BYTES)
        )

    def count_phrases(batches: Batches) -> Iterator[tuple[int, PhraseCounts]]:
        for row in rows_of(batches):
            stream = _TextStream.of(_deserialize_batch(row)["text"])
            phrases = Phrases(stream.data)
            yield row["request"], (phrases.strings, phrases.counts(stream.coded()))

    pair_counts = sum_over_tasks(
        texts.select("text"), count_pairs, (2**_TREE_BITS, 256)
    )
    trees = DecisionTrees.from_counts(pair_counts)
    bounds = shard_bounds(
        texts.select("text"),
        extract_phrases,
        _START_WEIGHTS.shape[1] * int(pair_counts.sum()),
    )
    batches_df = _serialize_batches(texts)
    with eager_shuffle_cleanup(docs.sparkSession):
        counts = EventCounts.of(batches_df, count_phrases, bounds)
    can_broadcast = counts.size <= broadcast_keys(docs.sparkSession)
    table = (
        ContextTable.from_counts(trees, *counts.collect()) if can_broadcast else None
    )
    return MixingModel(trees, counts, table, texts, batches_df)


def _serialize_batches(texts: DataFrame) -> DataFrame:
    """Serialize each batch of ``texts`` into one row with its ``size`` in bytes and a ``request`` id.

    The result is materialized so that lookup requests and scoring see the same batches even if a task is retried.
    """

    def serialize(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {
                    "texts": [zstandard.compress(sink.getvalue().to_pybytes())],
                    "size": [batch.nbytes],
                }
            )

    batches_df = map_batches(texts, serialize, "texts binary, size bigint")
    return materialize(batches_df.withColumn("request", monotonically_increasing_id()))


def _deserialize_batch(row: dict) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(row["texts"])).read_next_batch()


def _iter_streams(batches: Batches, text_bytes: int) -> Iterator[_TextStream]:
    return (
        _TextStream.of(batch["text"]) for batch in slice_batches(batches, text_bytes)
    )


def _table_entries(zeros: np.ndarray | int, ones: np.ndarray) -> np.ndarray:
    logits = np.log((ones + 0.4) / (zeros + 0.4))
    return 2 * np.rint(logits * (0.5 / _LOGIT_UNIT)).clip(-63, 63).astype(np.int8) + (
        zeros + ones >= _SURE_COUNT
    )


class _Prediction(NamedTuple):
    """Per-decision predictor logits, mixer weight set, mixed logit, APM cell and refined logit."""

    inputs: np.ndarray
    weight_set: np.ndarray
    mixed: np.ndarray
    cell: np.ndarray
    refined: np.ndarray


class _OnlineMixer:
    """Gated mixer and adaptive probability map, with separate state for each text in a batch.

    Both are updated with gradient steps divided by the accumulated curvature, so the step size decays over time.
    """

    def __init__(self, texts: int):
        self.weights = np.tile(_START_WEIGHTS.T * _LOGIT_UNIT, texts).astype(
            np.float32, order="C"
        )
        self.mixer_inertia = np.full(
            self.weights.shape[1], _MIXER_INERTIA / _LOGIT_UNIT**2
        )
        self.shifts = np.zeros(texts * _MAP_CELLS, np.float32)
        self.map_inertia = np.full(texts * _MAP_CELLS, _MAP_INERTIA)

    def predict(self, text: np.ndarray, entries: np.ndarray) -> _Prediction:
        gate = (entries[1] & 1) + 2 * (entries[2] & 1)
        inputs = entries.astype(np.float32)
        weight_set = (text * len(_START_WEIGHTS) + gate).astype(np.int64)
        terms = self.weights.take(weight_set, axis=1, mode="wrap")
        terms *= inputs
        mixed = (terms[0] + terms[1] + terms[2]).clip(-15.9, 15.9)
        cell = (
            text * _MAP_CELLS
            + (mixed * (_MAP_CELLS / 32) + _MAP_CELLS / 2).astype(text.dtype)
        ).astype(np.int64)
        return _Prediction(
            inputs, weight_set, mixed, cell, mixed + self.shifts.take(cell, mode="wrap")
        )

    def learn(self, prediction: _Prediction, labels: np.ndarray) -> None:
        prob = 1 / (1 + np.exp(-prediction.refined))
        curvature, grad_sum = _sum_pairs_by_bin(
            prediction.cell, prob * (1 - prob), labels - prob, len(self.shifts)
        )
        self.map_inertia += curvature
        self.shifts += (grad_sum / self.map_inertia).clip(-1, 1)

        error = labels - 1 / (1 + np.exp(-prediction.mixed))
        gradients = prediction.inputs * error
        # Approximate the curvature with the squared gradient to limit the update after a confident misprediction.
        squared_norms = np.einsum("kn,kn->n", gradients, gradients)
        curvature, grad_sum = _sum_pairs_by_bin(
            prediction.weight_set, squared_norms, gradients[0], len(self.mixer_inertia)
        )
        grad_sums = np.stack(
            [
                grad_sum,
                *_sum_pairs_by_bin(
                    prediction.weight_set, *gradients[1:], len(self.mixer_inertia)
                ),
            ]
        )
        self.mixer_inertia += curvature
        self.weights += grad_sums / self.mixer_inertia


def _sum_pairs_by_bin(
    bins: np.ndarray, first: np.ndarray, second: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum two arrays by bin in a single pass by packing them into complex numbers."""
    packed = np.empty(len(bins), np.complex128)
    sums = np.zeros(size, np.complex128)
    packed.real, packed.imag = first, second
    np.add.at(sums, bins, packed)
    return sums.real, sums.imag


def _code_lengths(
    trees: DecisionTrees,
    lookup_fn: Callable[[np.ndarray], np.ndarray],
    stream: _TextStream,
) -> np.ndarray:
    """Return each text's code length in bits. ``lookup_fn`` maps sorted, distinct events to their table entries."""
    phrases = Phrases(stream.data)
    phrase_events, offsets = events_of(phrases.strings)
    events, event_idx = np.unique(phrase_events, return_inverse=True)
    pairs = _extract_pairs(events)
    entries = strings_from_buffers(
        _orient_to_taken_branch(lookup_fn(events), trees.walk(pairs)[1]),
        counts_to_offsets(trees.depths.take(pairs)),
    )
    return _mixed_code_lengths(
        trees, stream, phrases, concat_by_phrase(entries.take(event_idx), offsets)
    )


def _mixed_code_lengths(
    trees: DecisionTrees, stream: _TextStream, phrases: Phrases, entries: pa.Array
) -> np.ndarray:
    """Return each text's code length in bits, given per-phrase entries oriented to the taken branches."""
    branches = (trees.walk(phrases.gram_pairs())[1] & 1).astype(np.uint8)
    chunk_starts = np.flatnonzero(np.diff(stream.starts // _CODED_AT_ONCE, prepend=-1))
    chunks = list(pairwise([*chunk_starts, len(stream.starts)]))
    offsets = np.append(stream.starts, len(stream.data))
    layouts = phrases.spread(
        entries, branches, (offsets[start : end + 1] for start, end in chunks)
    )
    bits = []
    for layout, (start, end) in zip(layouts, chunks):
        bits.append(
            _mix(layout, offsets[start:end] - offsets[start], stream.lengths[start:end])
        )
    return np.concatenate(bits)


def _mix(layout: Layout, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's code length in bits, given a row of taken branches and then one row of entries per predictor.

    Texts are processed in lockstep: each iteration predicts a block of bytes, then updates the mixer on that block.
    """
    # Sort by descending length so that the active texts are always a prefix of every array.
    order, (rows, offsets) = np.argsort(-lengths), layout
    starts = starts[order]
    lengths = lengths[order]
    mixer = _OnlineMixer(len(order))
    text_ids = np.arange(len(order), dtype=np.min_scalar_type(-len(mixer.shifts)))
    nats, position = np.zeros(len(order)), 0
    while num_active := np.count_nonzero(lengths > position):
        block_size = min(position + _FIRST_BLOCK, _LARGEST_BLOCK)
        block_starts = offsets.take(starts[:num_active] + position)
        sizes = (
            offsets.take(
                starts[:num_active]
                + np.minimum(lengths[:num_active], position + block_size)
            )
            - block_starts
        )
        block = np.concatenate(
            [
                rows[:, start : start + size]
                for start, size in zip(block_starts.tolist(), sizes.tolist())
            ],
            axis=1,
        )
        labels = block[0].astype(np.float32)
        text_offsets = counts_to_offsets(sizes)

        prediction = mixer.predict(
            np.repeat(text_ids[:num_active], sizes),
            _orient_to_taken_branch(block[1:], block[0]),
        )
        losses = np.log(1 + np.exp(prediction.refined)) - labels * prediction.refined
        nats[order[:num_active]] += np.add.reduceat(losses, text_offsets[:-1])
        position += block_size
        still_active = slice(text_offsets[np.count_nonzero(lengths > position)])
        mixer.learn(
            _Prediction(*(field[..., still_active] for field in prediction)),
            labels[still_active],
        )
    return nats / math.log(2)


def score_with_mixing_model(
    docs: DataFrame, model: MixingModel, with_training: bool = False
) -> DataFrame:
    """Score every row of ``docs``, including duplicates and rows with a null id.

    Each text is encoded as its words, with A-Z lowercased and one space after each, followed by an end marker.
    An empty or null text is just the end marker. Returns ``doc_id``, ``coded_bytes``, the code length in ``bits``,
    ``bits_per_byte``, and the log10 probability as ``score``.

    ``with_training`` also scores the model's training rows, with far less shuffling than including them in ``docs``.
    """
    texts = select_texts(docs)
    if model.table is None:
        costs = _costs_by_join(texts, model, with_training)
    else:
        costs = _costs_by_broadcast(
            texts.union(model.texts) if with_training else texts, model.table
        )
    return costs.withColumns(
        {
            "bits_per_byte": col("bits") / col("coded_bytes"),
            "score": -math.log10(2) * col("bits"),
        }
    )


def _costs_by_broadcast(texts: DataFrame, table: ContextTable) -> DataFrame:
    table_bc = texts.sparkSession.sparkContext.broadcast(table)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            stream = _TextStream.of(batch["text"])
            bits = _code_lengths(table_bc.value.trees, table_bc.value.look_up, stream)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "coded_bytes": stream.lengths, "bits": bits}
            )

    return map_batches(texts, score_batches, _COSTS)


def _costs_by_join(
    texts: DataFrame, model: MixingModel, with_training: bool
) -> DataFrame:
    """Score each batch of texts by joining against the model's shards to fetch the entries it needs.

    Requests and responses are several times larger than their texts, so batches are processed in a few passes, each of
    which frees its shuffle files. Every pass rescans the whole model, so inputs that are small relative to the training
    data use fewer passes. Training batches need no requests because the shards retain what they sent for counting.
    """
    trees_bc = texts.sparkSession.sparkContext.broadcast(model.trees)

    def build_requests(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
        for row in rows_of(batches):
            yield row["request"], Phrases(
                _TextStream.of(_deserialize_batch(row)["text"]).data
            ).strings

    def compute_entries(chains: Chains) -> pa.Array:
        return _event_entries(trees_bc.value, chains)

    def score_group(group: Iterator[dict]) -> Batches:
        batch = _deserialize_batch(next(group))
        stream = _TextStream.of(batch["text"])
        bits = _mixed_code_lengths(
            trees_bc.value,
            stream,
            Phrases(stream.data),
            pa.concat_arrays([*map(strings_in, group)]),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "coded_bytes": stream.lengths, "bits": bits}
        )

    def score_pass(pass_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        combined_df = responses_df.unionByName(
            pass_df.drop("size"), allowMissingColumns=True
        )
        return materialize(
            map_groups(combined_df, "request", "shard", score_group, _COSTS)
        )

    batches_df = _serialize_batches(texts)
    max_passes = min(_WAVES, model.counts.shards)
    costs = []
    input_bytes, training_bytes = (
        df.agg(F.sum("size")).first()[0] or 1 for df in (batches_df, model.bundles)
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        for in_pass in _request_pass_filters(
            min(max_passes, math.ceil(max_passes * input_bytes / training_bytes))
        ):
            pass_df = batches_df.filter(in_pass(col("request")))
            costs.append(
                score_pass(
                    pass_df, model.counts.join(pass_df, build_requests, compute_entries)
                )
            )
        for in_pass in _request_pass_filters(max_passes if with_training else 0):
            pass_df = model.bundles.filter(in_pass(col("request")))
            costs.append(
                score_pass(
                    pass_df, model.counts.answer_senders(in_pass, compute_entries)
                )
            )
    return reduce(DataFrame.union, costs)


def _request_pass_filters(count: int) -> list[Callable[[Column], Column]]:
    """Return one predicate for each of ``count`` passes that selects the request ids assigned to it."""

    def is_in_pass(pass_idx: int, request_id: Column) -> Column:
        return request_id % count == pass_idx

    return [partial(is_in_pass, pass_idx) for pass_idx in range(count)]
