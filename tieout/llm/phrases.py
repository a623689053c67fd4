"""Encode the prediction contexts of a text's bytes as short byte strings.

A *phrase* consists of a kind byte, a context prefix, and the bytes it predicts. Each predicted byte's context is
everything before it in the phrase, so a word is stored and shuffled once as text rather than as one hash per byte.

- A gram predicts one byte from the previous four.
- An opening predicts the first or second byte of a word from the previous two.
- A word predicts its remaining bytes, through the terminating space or end marker.
- A word pair predicts all of its second word.

An *event* packs a predicted byte into 64 bits: a 45-bit context hash, the tree id, and the byte itself.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.words import SPACE, counts_to_offsets, concat_ranges, mix64

# Whitespace-normalized text contains no newlines, so a newline is safe to use as the end marker.
END_MARKER = ord("\n")
HISTORY_BYTES = 4
TREE_BITS = 11
PAIR_BITS = TREE_BITS + 8
PAIR_MASK = np.uint64(2**PAIR_BITS - 1)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_GRAM_BITS = 8 * (HISTORY_BYTES + 1)
# An odd multiplier shifted into the high bits, which maps the last five of eight bytes to them without collisions.
_GRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F << 64 - _GRAM_BITS)
_RANK_BATCH_SIZE = 2**14
_RECENT_BITS, _NO_CODE = 18, np.uint64(2**32)
_KEY_BYTES, _HEAD_BYTES = 32, 28
_HEAD_MASKS = (
    (255 * np.tri(_HEAD_BYTES + 1, _KEY_BYTES, -1, np.uint8))
    .view(">u4")
    .astype(np.uint32)
)
# A word pair's kind byte is the end marker, so a text's first word follows two markers, as it does in the input.
_GRAM = 0
_OPENING = 1
_WORD = 2
_WORD_PAIR = END_MARKER


def strings_from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and its offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow binary array's data buffer and zero-based offsets. Inverse of :func:`strings_from_buffers`."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _encode_tree_byte_pairs(prev_two_bytes: np.ndarray, data: np.ndarray) -> np.ndarray:
    return (prev_two_bytes * _HASH_MULTIPLIER) >> (32 - TREE_BITS) << 8 | data


def tree_byte_pairs_at(data: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the packed (tree id, byte) pair at each index. The tree id is a hash of the previous two bytes."""
    return _encode_tree_byte_pairs(
        data.take(indices - 2).astype(np.uint32) << 8 | data.take(indices - 1),
        data.take(indices),
    )


def _is_word_delimiter(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data == END_MARKER)


def _word_ends(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_is_word_delimiter(data)) + 1


def context_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of bytes before the first predicted byte of each phrase."""
    starts = offsets[:-1]
    word_ends = np.append(_word_ends(data), len(data))
    kinds = data.take(starts)
    # Skip the search if every phrase is a complete word pair: each has three word ends, counting its leading marker.
    all_complete_pairs = (
        len(word_ends) == 3 * len(starts) + 1 and (kinds == _WORD_PAIR).all()
    )
    second_word_starts = (
        word_ends[1::3]
        if all_complete_pairs
        else word_ends.take(np.searchsorted(word_ends, starts + 2))
    )
    prefix_lengths = np.where(
        kinds == _WORD_PAIR,
        second_word_starts - starts,
        1 + np.where(kinds == _GRAM, HISTORY_BYTES, 2),
    )
    return np.minimum(prefix_lengths, np.diff(offsets))


def events_of(phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the events predicted by the phrases, and each phrase's offset into the event array."""
    data, offsets = strings_to_buffers(phrases)
    starts = offsets[:-1]
    prefix_lengths = context_prefix_lengths(data, offsets)
    event_counts = np.diff(offsets) - prefix_lengths
    indices = concat_ranges(starts + prefix_lengths, event_counts)
    hash_sums = mix64(concat_ranges(0, np.diff(offsets)) << 8 | data).cumsum()
    contexts = hash_sums.take(indices - 1) - np.repeat(
        hash_sums.take(starts) - data.take(starts), event_counts
    )
    return mix64(contexts) & ~PAIR_MASK | tree_byte_pairs_at(
        data, indices
    ), counts_to_offsets(event_counts)


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _RANK_BATCH_SIZE)
        for start in range(0, count, _RANK_BATCH_SIZE)
    ]


def _byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a row of ``width`` bytes for each start offset, zero-padded past the end of ``data``."""
    windows = np.ndarray(
        len(data) + 1,
        f"V{width}",
        np.append(data, np.zeros(width, np.uint8)),
        strides=(1,),
    )
    return windows[starts].view(np.uint8).reshape(-1, width)


def _first_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the first mismatched column in each row, or the last column if the rows are equal."""
    mismatches = left != right
    mismatches[:, -1] = True
    return mismatches.argmax(axis=1)


def common_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each phrase and the next. Phrases must be distinct and prefix-free."""
    width, prefixes = _KEY_BYTES, _byte_windows(data, offsets[:-1], _KEY_BYTES)
    lcp = _first_differences(prefixes[:-1], prefixes[1:])
    pending = np.flatnonzero(lcp == width - 1)
    while len(pending):
        width *= 2
        n_matched = _first_differences(
            *(
                _byte_windows(data, offsets[pending + side] + lcp[pending], width)
                for side in (0, 1)
            )
        )
        lcp[pending] += n_matched
        pending = pending[n_matched == width - 1]
    return lcp


def _sort_keys(values: pa.Array) -> np.ndarray:
    """Build a uint32 sort key row for each string: its prefix, followed by its length or, for long strings, its rank."""
    data, offsets = strings_to_buffers(values)
    keys = _byte_windows(data, offsets[:-1], _KEY_BYTES).view(np.uint32)
    lengths = np.diff(offsets)
    for batch in _batch_slices(len(keys)):
        np.bitwise_and(
            keys[batch].view(">u4"),
            _HEAD_MASKS.take(lengths[batch], axis=0, mode="clip"),
            out=keys[batch],
        )
    long_indices = np.flatnonzero(lengths > _HEAD_BYTES)
    lengths[long_indices] = (
        _HEAD_BYTES + pc.rank(values.take(long_indices), tiebreaker="dense").to_numpy()
    )
    keys[:, -1] = lengths
    return keys


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct strings and the inverse indices. Presorted runs only need to be merged."""
    min_len, max_len = pc.min_max(pc.binary_length(values)).as_py().values()
    if min_len and min_len == max_len < 8:
        packed = np.ndarray(
            len(values),
            ">u8",
            np.append(strings_to_buffers(values)[0], np.zeros(8, np.uint8)),
            strides=max_len,
        )
        uniques, inverse = distinct_numbers((packed >> 64 - 8 * max_len).view(np.int64))
        return _numbers_to_strings(uniques, max_len), inverse
    keys = _sort_keys(values)
    # NumPy compares Unicode strings as sequences of uint32 values, without decoding them.
    order = keys.view(f"U{keys.shape[1]}").ravel().argsort(kind="stable")
    is_first = np.ones(len(keys), bool)
    for batch in _batch_slices(len(keys)):
        sorted_keys = keys.take(order[batch.start : batch.stop + 1], axis=0)
        is_first[1:][batch] = (
            (sorted_keys[1:] != sorted_keys[:-1]).view(np.uint64).ravel()
        )
    del keys
    inverse = np.empty(len(order), np.int32)
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return values.take(order.compress(is_first)), inverse


def distinct_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate non-negative 64-bit integers, as in :func:`distinct`. May overwrite ``values`` to avoid a copy."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    # Pack each value's index into its spare bits so that an in-place sort can replace an argsort.
    chunks = [values[batch] for batch in _batch_slices(len(values))]
    for chunk_index, chunk in enumerate(chunks):
        chunk <<= index_bits
        chunk |= np.arange(len(chunk)) + chunk_index * _RANK_BATCH_SIZE
    values.sort()
    uniques = [values[:0]]
    inverse = np.empty(len(values), np.int32)
    last_value = -1
    last_rank = -1
    for chunk in chunks:
        unpacked = chunk >> index_bits
        is_first = np.diff(unpacked, prepend=last_value) != 0
        inverse[chunk & (2**index_bits - 1)] = (
            is_first.cumsum(dtype=np.int32) + last_rank
        )
        uniques.append(unpacked.compress(is_first))
        last_value = unpacked[-1]
        last_rank = last_rank + len(uniques[-1])
    return np.concatenate(uniques), inverse


def _distinct_grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`distinct_numbers` to the grams ending at each byte, sorting only misses in a cache of recent grams."""
    windows = np.ndarray(
        len(data),
        ">u8",
        np.append(np.full(7, END_MARKER, np.uint8), data),
        strides=(1,),
    )
    # Slot and tag uniquely identify a gram. A slot stores tag + code, so subtracting another tag gives an invalid code.
    cache = np.full(2**_RECENT_BITS, _NO_CODE)
    codes = np.empty(len(data), np.int32)
    candidates = []
    count = 0
    for batch in _batch_slices(len(data)):
        grams = windows[batch].astype(np.uint64)
        hashes = grams * _GRAM_HASH_MULTIPLIER
        slots = (hashes >> 64 - _RECENT_BITS).view(np.int64)
        tags = hashes << _RECENT_BITS
        codes[batch] = cached_codes = cache.take(slots) - tags
        misses = np.flatnonzero(cached_codes >= _NO_CODE)
        codes[batch][misses] = new_codes = np.arange(
            count, count + len(misses), dtype=np.uint64
        )
        cache[slots.take(misses)] = tags.take(misses) + new_codes
        candidates.append(grams.take(misses).view(np.int64) & 2**_GRAM_BITS - 1)
        count += len(misses)
    candidates = np.concatenate(candidates)
    grams, inverse = distinct_numbers(candidates)
    for batch in _batch_slices(len(data)):
        codes[batch] = inverse.take(codes[batch])
    return grams, codes


def _numbers_to_strings(numbers: np.ndarray, width: int) -> pa.Array:
    data = numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -width:]
    return strings_from_buffers(data.ravel(), np.arange(len(numbers) + 1) * width)


def _prepend_kind(kind: int, strings: pa.Array) -> pa.Array:
    data, offsets = strings_to_buffers(strings)
    return strings_from_buffers(
        np.insert(data, offsets[:-1], kind), offsets + np.arange(len(offsets))
    )


def _gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the given ranges of ``values`` and return them with their offsets. Ranges must be non-empty."""
    offsets = counts_to_offsets(lengths)
    gathered = np.empty(offsets[-1], values.dtype)
    for batch in _batch_slices(len(starts)):
        bounds = offsets[batch.start : batch.stop + 1]
        strides = np.ones(bounds[-1] - bounds[0], np.int64)
        strides[0], strides[bounds[1:-1] - bounds[0]] = (
            starts[batch.start],
            np.diff(starts[batch]) - lengths[batch][:-1] + 1,
        )
        values.take(strides.cumsum(), out=gathered[bounds[0] : bounds[-1]], mode="wrap")
    return gathered, offsets


class Layout(NamedTuple):
    """Rows of values aligned with the bytes of a group of texts. Values for byte ``i`` start at column ``offsets[i]``."""

    rows: np.ndarray
    offsets: np.ndarray


class Phrases:
    """The sorted, distinct phrases (``strings``) of whitespace-normalized texts delimited by runs of end markers."""

    def __init__(self, data: np.ndarray):
        self._grams, self._gram = _distinct_grams(data)
        self._early = _is_word_delimiter(self._grams >> 8 & 0xFF) | _is_word_delimiter(
            self._grams >> 16 & 0xFF
        )
        self._openings, self._opening = distinct_numbers(
            self._grams[self._early] & 0xFFFFFF
        )

        word_offsets = np.append(0, _word_ends(data))
        self._opens = word_offsets[:-1]
        encoded = strings_from_buffers(data, word_offsets).dictionary_encode()
        self._words, inverse = distinct(encoded.dictionary)
        self._word = inverse.take(encoded.indices.to_numpy())
        prev_word_ids = np.roll(self._word, 1).astype(np.int64)
        self._word_pairs, self._word_pair = distinct_numbers(
            prev_word_ids * len(self._words) + self._word
        )
        self._firsts = counts_to_offsets(
            [*map(len, (self._grams, self._openings, self._words, self._word_pairs))]
        )

    @cached_property
    def strings(self) -> pa.Array:
        """The encoded phrases, ordered by kind: grams, openings, words, then word pairs."""
        first_ids, second_ids = np.divmod(self._word_pairs, len(self._words))
        pair_parts = pa.concat_arrays(
            [_prepend_kind(_WORD_PAIR, self._words), self._words]
        )
        data, offsets = strings_to_buffers(
            pair_parts.take(
                np.stack([first_ids, second_ids + len(self._words)], axis=1).ravel()
            )
        )
        phrases_by_kind = [
            _numbers_to_strings(_GRAM << _GRAM_BITS | self._grams, HISTORY_BYTES + 2),
            _prepend_kind(_OPENING, _numbers_to_strings(self._openings, 3)),
            _prepend_kind(_WORD, self._words),
            strings_from_buffers(data, offsets[::2].copy()),
        ]
        return pa.concat_arrays(phrases_by_kind)

    def counts(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each phrase among the bytes selected by ``byte_mask``."""
        counts = np.zeros(self._firsts[-1], np.int64)
        word_mask = byte_mask.take(self._opens)
        gram_counts, opening_counts, word_counts, pair_counts = np.split(
            counts, self._firsts[1:-1]
        )
        np.add.at(gram_counts, self._gram[byte_mask], 1)
        np.add.at(opening_counts, self._opening, gram_counts[self._early])
        np.add.at(word_counts, self._word[word_mask], 1)
        np.add.at(pair_counts, self._word_pair[word_mask], 1)
        return counts

    def gram_pairs(self) -> np.ndarray:
        """Return the packed (tree id, predicted byte) pair of each gram."""
        return _encode_tree_byte_pairs(
            (self._grams >> 8 & 0xFFFF).astype(np.uint32), self._grams & 0xFF
        )

    def spread(
        self,
        values: pa.Array,
        labels: np.ndarray,
        boundary_groups: Iterable[np.ndarray],
    ) -> Iterator[Layout]:
        """Align ``values`` (one string per phrase) with the text bytes, yielding a layout per group of text boundaries.

        All phrases must have the same number of values for a given byte, and ``labels`` has one entry per gram
        value. The output rows are the labels, followed by the values for three contexts: the previous four bytes,
        the current word prefix, and the word pair.
        """
        grams, openings, words, word_pairs = (
            values[start:end] for start, end in pairwise(self._firsts)
        )
        gram_values, starts = strings_to_buffers(grams)
        lengths = np.diff(starts)
        has_opening = np.repeat(self._early, lengths)
        # Pack the gram-dependent fields so one lookup fetches the label, the gram's value and any opening value.
        packed = np.stack([labels, gram_values, gram_values, ~has_opening], axis=1)
        packed[has_opening, 2] = strings_to_buffers(openings.take(self._opening))[0]
        for bounds in boundary_groups:
            gram_ids = self._gram[bounds[0] : bounds[-1]].astype(np.int64)
            word_bounds = np.searchsorted(self._opens, bounds)
            gathered, offsets = _gather_ranges(
                packed.view("<u4").ravel(),
                starts.take(gram_ids),
                lengths.take(gram_ids),
            )
            rows = np.empty((4, len(gathered)), np.uint8)
            for row in rows:
                row[:] = gathered
                gathered >>= 8
            rows[2][rows[3].view(bool)] = strings_to_buffers(
                words.take(self._word[word_bounds[0] : word_bounds[-1]])
            )[0]
            # End markers between texts have different values in word pairs than in grams, so realign at each text.
            pair_values, pair_offsets = strings_to_buffers(
                word_pairs.take(self._word_pair[word_bounds[0] : word_bounds[-1]])
            )
            for dest, (start, end) in zip(
                offsets.take(bounds - bounds[0]),
                pairwise(pair_offsets.take(word_bounds - word_bounds[0])),
            ):
                rows[3, dest : dest + end - start] = pair_values[start:end][
                    : len(gathered) - dest
                ]
            yield Layout(rows.view(np.int8), offsets)
