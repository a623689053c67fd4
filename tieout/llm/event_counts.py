"""Exact event counts, stored as a Spark table of phrases whose shard count scales with the number of events.

Phrases are range-partitioned, so a shard holds all events of a context unless one of its bounds starts with that
context. Counts for those few boundary contexts are aggregated across shards. Phrases are shuffled as sorted,
deduplicated lists, so frequent phrases do not cause skew. Each shard records which list contributed which phrases,
so it can serve lookups for those lists later without shuffling them again.

Events take dozens of times more memory than the phrases that encode them, so tasks process each shard in small blocks.
Like shards, blocks share contexts only at their boundaries, and only those contexts are hashed. The rest are derived
from the sort order, in which phrases with the same context are contiguous.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter, methodcaller
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.frames import Batches, map_batches
from tieout.llm.phrases import (
    PAIR_MASK,
    strings_to_buffers,
    common_prefix_lengths,
    distinct,
    events_of,
    context_prefix_lengths,
    strings_from_buffers,
    tree_byte_pairs_at,
)
from tieout.llm.words import counts_to_offsets, offsets_to_segment_ids, concat_ranges
from tieout.sources.workspace import materialize

_SHARD_EVENTS = 2**23
_SAMPLE_STRIDE_SHARE = 2**-10
_SAMPLE_ROW_STRIDE = 8
_BOUND_BYTES = 2**10
_ASKED_BYTES, _BLOCK_BYTES = 2**23, 2**17
_PARTS = "request bigint, shard bigint, strings binary, sizes binary"
_SENDERS = pa.list_(pa.struct([("request", pa.int64()), ("gaps", pa.binary())]))

Counts = tuple[np.ndarray, np.ndarray]
PhraseCounts = tuple[pa.Array, np.ndarray]


class Chains(NamedTuple):
    """Event sequences with their training ``counts``. Chain ``i`` is ``pairs[offsets[i] : offsets[i + 1]]``.

    ``contexts`` holds the context id of each chain's first event. Each later event is the only one in its context.
    Chains that are not ``wanted`` contribute only their counts.
    """

    contexts: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    offsets: np.ndarray
    wanted: np.ndarray


ChainLookup = Callable[[Chains], pa.Array]


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress unsigned integers, with a one-byte header for their width."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return byte_planes.T.ravel().view(f"<u{packed[0]}").astype(np.uint64)


def _pack_strings(strings: pa.Array) -> dict[str, bytes]:
    data, offsets = strings_to_buffers(strings)
    return {
        "strings": zstandard.compress(data.tobytes(), 1),
        "sizes": _pack(np.diff(offsets)),
    }


def strings_in(row: dict) -> pa.Array:
    """Decompress the phrases or lookup results stored in a row."""
    return strings_from_buffers(
        zstandard.decompress(row["strings"]), counts_to_offsets(_unpack(row["sizes"]))
    )


def _iter_shard_slices(
    phrases: pa.Array, bounds: list[bytes]
) -> Iterator[tuple[int, slice]]:
    """Yield each shard id with its slice of the sorted phrases, skipping empty slices."""
    splits = [
        0,
        *(bisect_left(phrases, bound, key=methodcaller("as_py")) for bound in bounds),
        len(phrases),
    ]
    return (
        (shard, slice(start, end))
        for shard, (start, end) in enumerate(pairwise(splits))
        if start < end
    )


def _split_into_blocks(phrases: pa.Array) -> list[slice]:
    """Split phrases into blocks of about ``_BLOCK_BYTES`` to bound the size of their event arrays."""
    starts = strings_to_buffers(phrases)[1][:-1]
    splits = np.flatnonzero(np.diff(starts // _BLOCK_BYTES, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*splits, len(phrases)])]


def _boundary_contexts(bounds: list[bytes], shard: int) -> np.ndarray:
    """Return the contexts that the shard may share with other shards."""
    return (
        events_of(pa.array(bounds[max(shard - 1, 0) : shard + 1], pa.large_binary()))[0]
        >> 8
    )


def _filter_by_contexts(
    contexts: np.ndarray, events: np.ndarray, counts: np.ndarray
) -> Counts:
    """Return the events whose context is in ``contexts``, with their counts."""
    contexts = np.sort(contexts)
    mask = np.searchsorted(contexts, events >> 8) < np.searchsorted(
        contexts, events >> 8, "right"
    )
    return events[mask], counts[mask]


def _event_counts(phrases: pa.Array, counts: np.ndarray) -> Counts:
    events, offsets = events_of(phrases)
    return events, np.repeat(counts, np.diff(offsets))


def _merge_counts(parts: list[Counts]) -> Counts:
    events, counts = (
        map(np.concatenate, zip(*parts)) if parts else np.empty((2, 0), np.uint64)
    )
    events, inverse = np.unique(events, return_inverse=True)
    return events, np.bincount(inverse, counts)


def concat_by_phrase(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate per-event strings into one string per phrase, using the offsets from ``events_of``."""
    data, starts = strings_to_buffers(values)
    return strings_from_buffers(data, starts.take(offsets))


def _outer_contexts(phrases: pa.Array) -> np.ndarray:
    """Return the contexts of the first and last sorted phrases, the only ones that can extend outside the range."""
    return events_of(pa.concat_arrays([phrases[:1], phrases[-1:]]))[0] >> 8


def _common_prefix_with_last_marked(
    is_marked: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """For each phrase after the first, return its common prefix length with the nearest preceding marked phrase.

    Falls back to the first phrase if no preceding phrase is marked.
    """
    segment_bias = is_marked[:-1].cumsum() << 32
    return np.minimum.accumulate(lcp - segment_bias) + segment_bias


class _PhraseBlock:
    """The events of a block of sorted, distinct phrases with training frequencies ``counts``.

    A requested phrase has one chain per event shared with an adjacent phrase, plus one for its remaining events.
    Other phrases are counted only in contexts they share with a requested phrase or with the first or last phrase.

    Attributes:
        border: Block-local counts for the contexts of the first and last phrases.
    """

    def __init__(self, phrases: pa.Array, counts: np.ndarray, is_requested: np.ndarray):
        data, offsets = strings_to_buffers(phrases)
        context_lengths = context_prefix_lengths(data, offsets)
        lcp = common_prefix_lengths(data, offsets)
        num_events = np.diff(offsets) - context_lengths
        shared_depth = np.append(0, lcp) - context_lengths
        prev_lcp = np.append(
            0,
            np.maximum(
                _common_prefix_with_last_marked(is_requested, lcp),
                lcp * is_requested[1:],
            ),
        )
        next_lcp = np.append(
            np.maximum(
                _common_prefix_with_last_marked(is_requested[::-1], lcp[::-1])[::-1],
                lcp * is_requested[:-1],
            ),
            0,
        )
        num_chains = (np.maximum(prev_lcp, next_lcp) - context_lengths + 1).clip(
            is_requested, num_events
        )
        num_chains[[0, -1]] = num_events[[0, -1]]

        # Sorting by depth within the phrase makes events with the same context contiguous, as well as equal events.
        chain_offsets = counts_to_offsets(num_chains)
        phrase_ids = offsets_to_segment_ids(chain_offsets)
        depth = np.arange(len(phrase_ids)) - chain_offsets.take(phrase_ids)
        order = depth.astype(np.min_scalar_type(num_chains.max())).argsort(
            kind="stable"
        )
        chain_mask = is_requested.take(phrase_ids)
        phrase_ids = phrase_ids.take(order)
        depth = depth.take(order)
        is_new_chain = depth >= shared_depth.take(phrase_ids)
        chain_ids = np.empty(len(order), np.int32)
        chain_ids[order] = is_new_chain.cumsum(dtype=np.int32) - 1
        chain_starts = np.flatnonzero(is_new_chain)
        totals = np.diff(
            counts_to_offsets(counts.take(phrase_ids)).take(
                np.append(chain_starts, len(is_new_chain))
            )
        )

        phrase_ids = phrase_ids.take(chain_starts)
        depth = depth.take(chain_starts)
        contexts = (depth > shared_depth.take(phrase_ids)).cumsum(dtype=np.int32) - 1
        lengths = 1 + ((num_events - num_chains) * is_requested).take(phrase_ids) * (
            depth == (num_chains - 1).take(phrase_ids)
        )
        pairs = tree_byte_pairs_at(
            data,
            concat_ranges(
                (offsets[:-1] + context_lengths).take(phrase_ids) + depth, lengths
            ),
        )
        self._chains = Chains(
            contexts,
            totals,
            pairs,
            counts_to_offsets(lengths),
            np.zeros(len(chain_starts), bool),
        )
        self._asked = chain_ids.compress(chain_mask)
        self._asked_offsets = counts_to_offsets(num_chains * is_requested)
        self._chains.wanted.put(self._asked, True)

        self._outer, first_indices = np.unique(
            _outer_contexts(phrases), return_index=True
        )
        self._numbers = contexts.take(
            np.append(
                chain_ids[: chain_offsets[1]], chain_ids[chain_offsets[-2] :]
            ).take(first_indices)
        )
        starts, ends = np.searchsorted(contexts, [self._numbers, self._numbers + 1])
        self._shared = concat_ranges(starts, ends - starts)
        events = np.repeat(self._outer << 8, ends - starts) | pairs.take(
            self._chains.offsets.take(self._shared)
        )
        self.border = events, totals.take(self._shared)

    def answers(self, border: Counts, lookup_fn: ChainLookup) -> pa.Array:
        """Return one result string per phrase (empty unless requested), given total counts for boundary contexts."""
        events, counts = _merge_counts([_filter_by_contexts(self._outer, *border)])
        local_indices = np.searchsorted(events, self.border[0])
        self._chains.counts[self._shared] = counts.take(local_indices)
        events = np.delete(events, local_indices)
        counts = np.delete(counts, local_indices)
        contexts = self._numbers.take(np.searchsorted(self._outer, events >> 8))
        ends = len(self._chains.pairs) + 1 + np.arange(len(events))
        external_chains = (
            contexts,
            counts,
            (events & PAIR_MASK).astype(np.uint32),
            ends,
            np.zeros(len(events), bool),
        )
        results = lookup_fn(Chains(*map(np.append, self._chains, external_chains)))
        return concat_by_phrase(results.take(self._asked), self._asked_offsets)


def _lookup_phrases(
    stored: PhraseCounts, border: Counts, requested: pa.Array, lookup_fn: ChainLookup
) -> pa.Array:
    phrases, inverse = distinct(pa.concat_arrays([stored[0], requested]))
    stored_indices, requested_indices = np.split(inverse, [len(stored[0])])
    counts = np.zeros(len(phrases), np.int64)
    is_requested = np.zeros(len(phrases), bool)
    counts[stored_indices], is_requested[requested_indices] = stored[1], True
    return _compute_requested_entries(
        phrases, counts, is_requested, border, lookup_fn
    ).take(requested_indices)


def _compute_requested_entries(
    phrases: pa.Array,
    counts: np.ndarray,
    is_requested: np.ndarray,
    border: Counts,
    lookup_fn: ChainLookup,
) -> pa.Array:
    """Return one result string for each of a shard's sorted, distinct phrases (empty unless requested)."""
    blocks = [
        _PhraseBlock(phrases[span], counts[span], is_requested[span])
        for span in _split_into_blocks(phrases)
    ]
    events, totals = _merge_counts([block.border for block in blocks])
    is_interior = ~np.isin(events, border[0])
    border = np.append(events[is_interior], border[0]), np.append(
        totals[is_interior], border[1]
    )
    return pa.concat_arrays([block.answers(border, lookup_fn) for block in blocks])


def _subsample_batches(batches: Batches) -> Batches:
    """Sample rows at a fixed stride and regroup them into batches of the original size."""
    sampled = (batch[::_SAMPLE_ROW_STRIDE] for batch in batches)
    while parts := list(islice(sampled, _SAMPLE_ROW_STRIDE)):
        yield pa.concat_batches(parts)


def shard_bounds(
    source: DataFrame,
    phrase_fn: Callable[[Batches], Iterator[pa.Array]],
    num_events: int,
) -> list[bytes]:
    """Compute shard bounds for the sorted, distinct phrases from ``phrase_fn``, sized for about ``num_events`` events.

    Bounds are estimated from a sample, which affects how evenly bytes are spread across shards but never the counts.
    """
    num_shards = num_events // _SHARD_EVENTS + 1
    stride = max(1, int(_SHARD_EVENTS * _SAMPLE_STRIDE_SHARE))
    if num_shards == 1:
        return []

    def sample_phrases(batches: Batches) -> Batches:
        for phrases in phrase_fn(_subsample_batches(batches)):
            data, offsets = strings_to_buffers(phrases)
            positions = np.random.default_rng(phrases.nbytes).integers(
                len(data), size=len(data) // stride + 1
            )
            sample = pc.binary_slice(phrases, 0, _BOUND_BYTES).take(
                np.searchsorted(offsets, positions, "right") - 1
            )
            yield pa.record_batch({"phrase": sample.cast(pa.binary())})

    sample = sorted(
        map_batches(source, sample_phrases, "phrase binary")
        .toArrow()["phrase"]
        .to_pylist()
    )
    return [sample[shard * len(sample) // num_shards] for shard in range(1, num_shards)]


def rows_of(batches: Batches) -> Iterator[dict]:
    """Iterate over the rows of the batches as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def map_groups(
    df: DataFrame,
    key: str,
    order: str,
    func: Callable[[Iterator[dict]], Batches],
    schema: str,
) -> DataFrame:
    """Group rows by ``key`` and stream each group through ``func``, sorted by ``order`` with nulls first."""

    def process_partition(batches: Batches) -> Batches:
        for _, group in groupby(rows_of(batches), itemgetter(key)):
            yield from func(group)
            pa.default_memory_pool().release_unused()

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, order), process_partition, schema
    )


@dataclass(frozen=True)
class EventCounts:
    """A materialized count table with one row per shard.

    Attributes:
        stored: Each shard's distinct phrases, their counts, and ``senders``, the phrase indices of each request.
        bounds: The lower bound of each shard after the first.
        border: Global counts for the contexts that are a prefix of a bound.
        size: The number of events the distinct phrases predict, an upper bound on the number of distinct events.
    """

    stored: DataFrame
    bounds: list[bytes]
    border: Counts
    size: int

    @property
    def rows(self) -> DataFrame:
        """Each shard's distinct phrases and their counts."""
        return self.stored.drop("senders")

    @property
    def shards(self) -> int:
        """The number of shards, including empty ones."""
        return len(self.bounds) + 1

    @classmethod
    def of(
        cls,
        source: DataFrame,
        count_fn: Callable[[Batches], Iterator[tuple[int, PhraseCounts]]],
        bounds: list[bytes],
    ) -> Self:
        """Aggregate the counts from ``count_fn``, which yields lists of sorted, distinct phrases by request id."""

        def emit_partial_counts(batches: Batches) -> Batches:
            for request, (phrases, counts) in count_fn(batches):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "request": request,
                            "shard": n,
                            **_pack_strings(phrases[span]),
                            "counts": _pack(counts[span]),
                        }
                        for n, span in _iter_shard_slices(phrases, bounds)
                    ]
                )

        def aggregate_shard(group: Iterator[dict]) -> Batches:
            parts = list(group)
            shard, (phrases, inverse) = parts[0]["shard"], distinct(
                pa.concat_arrays([*map(strings_in, parts)])
            )
            counts, senders = np.zeros(len(phrases)), []
            for part in parts:
                part_counts = _unpack(part["counts"])
                indices = inverse[: len(part_counts)]
                inverse = inverse[len(part_counts) :]
                counts[indices] += part_counts
                senders.append(
                    {
                        "request": part["request"],
                        "gaps": _pack(np.diff(indices, prepend=0)),
                    }
                )
            del parts
            contexts = _boundary_contexts(bounds, shard)
            border = []
            num_events = 0
            for span in _split_into_blocks(phrases):
                if np.isin(_outer_contexts(phrases[span]), contexts).any():
                    block = _PhraseBlock(
                        phrases[span], counts[span], np.zeros(len(counts[span]), bool)
                    )
                    border.append(_filter_by_contexts(contexts, *block.border))
                data, offsets = strings_to_buffers(phrases[span])
                num_events += len(data) - int(
                    context_prefix_lengths(data, offsets).sum()
                )
            packed = {
                **_pack_strings(phrases),
                "counts": _pack(counts),
                "border": [*map(_pack, _merge_counts(border))],
            }
            row = pa.RecordBatch.from_pylist(
                [{"shard": shard, **packed, "size": num_events}]
            )
            yield row.append_column("senders", pa.array([senders], _SENDERS))

        schema = (
            "shard bigint, strings binary, sizes binary, counts binary, border array<binary>, size bigint, "
            "senders array<struct<request: bigint, gaps: binary>>"
        )
        partial_counts_df = map_batches(
            source, emit_partial_counts, f"{_PARTS}, counts binary"
        )
        shards_df = materialize(
            map_groups(partial_counts_df, "shard", "shard", aggregate_shard, schema)
        )
        border = _merge_counts(
            [
                tuple(map(_unpack, row.border))
                for row in shards_df.select("border").collect()
            ]
        )
        return cls(
            shards_df.drop("border", "size"),
            bounds,
            border,
            shards_df.agg(F.sum("size")).first()[0] or 0,
        )

    def collect(self) -> Counts:
        """Collect all events and their counts to the driver, sorted by event."""
        rows = rows_of(self.rows.toArrow().to_batches())
        return _merge_counts(
            [_event_counts(strings_in(row), _unpack(row["counts"])) for row in rows]
        )

    def join(
        self,
        source: DataFrame,
        request_fn: Callable[[Batches], Iterator[tuple[int, pa.Array]]],
        lookup_fn: ChainLookup,
    ) -> DataFrame:
        """Route lookup requests, each an id with sorted, distinct phrases, to the shards covering those phrases.

        ``lookup_fn`` receives event chains with complete counts for every context (zero for unseen events) and
        returns one string per chain. A phrase's result is the concatenation of its chains' results. Returns rows for
        :func:`strings_in` with their ``request`` and ``shard``; shard order matches phrase order.
        """
        bounds, border = self.bounds, self.border

        def route_requests(batches: Batches) -> Batches:
            for request, phrases in request_fn(batches):
                parts = _iter_shard_slices(phrases, bounds)
                yield pa.RecordBatch.from_pylist(
                    [
                        {"request": request, "shard": n, **_pack_strings(phrases[span])}
                        for n, span in parts
                    ]
                )

        def build_responses(
            shard: int, stored: PhraseCounts, requests: dict[int, pa.Array]
        ) -> pa.RecordBatch:
            boundary_counts = _filter_by_contexts(
                _boundary_contexts(bounds, shard), *border
            )
            results = _lookup_phrases(
                stored,
                boundary_counts,
                pa.concat_arrays([*requests.values()]),
                lookup_fn,
            )
            parts = zip(
                requests, pairwise(counts_to_offsets([*map(len, requests.values())]))
            )
            return pa.RecordBatch.from_pylist(
                [
                    {"request": n, "shard": shard, **_pack_strings(results[start:end])}
                    for n, (start, end) in parts
                ]
            )

        def process_requests(group: Iterator[dict]) -> Batches:
            stored = (pa.array([], pa.large_binary()), np.empty(0))
            pending = {}
            pending_bytes = 0
            for row in group:
                if row["request"] is None:
                    stored = strings_in(row), _unpack(row["counts"])
                    continue
                pending[row["request"]] = phrases = strings_in(row)
                if (pending_bytes := pending_bytes + phrases.nbytes) >= _ASKED_BYTES:
                    yield build_responses(row["shard"], stored, pending)
                    pending, pending_bytes = {}, 0
            if pending:
                yield build_responses(row["shard"], stored, pending)

        combined_df = map_batches(source, route_requests, _PARTS).unionByName(
            self.rows, allowMissingColumns=True
        )
        return map_groups(combined_df, "shard", "request", process_requests, _PARTS)

    def answer_senders(
        self, request_filter: Callable[[Column], Column], lookup_fn: ChainLookup
    ) -> DataFrame:
        """Return the :meth:`join` results for the already counted lists whose request id passes ``request_filter``.

        Their phrases are already stored in the shards, so neither the phrases nor the shards are shuffled.
        """
        bounds, border = self.bounds, self.border

        def build_responses(row: dict) -> pa.RecordBatch:
            shard = row["shard"]
            phrases = strings_in(row)
            counts = _unpack(row["counts"]).astype(np.int64)
            indices = {
                sender["request"]: _unpack(sender["gaps"]).cumsum()
                for sender in row["senders"]
            }
            is_requested = np.zeros(len(phrases), bool)
            for idx in indices.values():
                is_requested[idx] = True
            results = _compute_requested_entries(
                phrases,
                counts,
                is_requested,
                _filter_by_contexts(_boundary_contexts(bounds, shard), *border),
                lookup_fn,
            )
            return pa.RecordBatch.from_pylist(
                [
                    {"request": n, "shard": shard, **_pack_strings(results.take(idx))}
                    for n, idx in indices.items()
                ]
            )

        def process_requests(batches: Batches) -> Batches:
            for row in rows_of(batches):
                if row["senders"]:
                    yield build_responses(row)
                    pa.default_memory_pool().release_unused()

        senders = F.filter("senders", lambda sender: request_filter(sender["request"]))
        return map_batches(
            self.stored.withColumn("senders", senders), process_requests, _PARTS
        )
