"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Byte class lookup tables for ``bytes.translate``. Every byte of a non-ASCII character counts as a letter.
LETTER_MASK = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
PUNCTUATION_MASK = bytes(not LETTER_MASK[byte] and byte != SPACE for byte in range(256))
_NORMALIZATION_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on the whole input value."""
    mixed = values.astype(np.uint64) * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a space after each, returning the bytes and per-text offsets."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and collapse whitespace to one space after each word, returning the bytes and per-text offsets."""
    joined, offsets = concat_texts(texts)
    data = np.frombuffer(joined.translate(_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts on ASCII whitespace, returning dictionary-encoded words and per-text word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    return words.filter(non_empty).dictionary_encode(), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


class Runs(NamedTuple):
    """Contiguous runs of one byte class. The runs of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, byte_class: bytes = LETTER_MASK) -> "Runs":
        """Find all runs of ``byte_class``, which defaults to letters and digits."""
        data, text_offsets = concat_texts(texts)
        in_class = np.frombuffer(b"\0" + data.translate(byte_class), bool)
        boundaries = np.flatnonzero(in_class[1:] != in_class[:-1])
        starts = boundaries[0::2].copy()
        return cls(
            data + bytes(8),
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def heads(self, width: int) -> np.ndarray:
        """Return the first ``width`` bytes (at most eight) of each run as a little-endian integer."""
        return self._load(self.starts, np.minimum(self.lengths, width))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each run's full contents."""
        hashes = self.heads(8)
        long_runs = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_runs] - 1) // 8
        run_ids = np.repeat(long_runs, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = self._load(
            self.starts[run_ids] + chunk_offsets,
            np.minimum(self.lengths[run_ids] - chunk_offsets, 8),
        )
        np.add.at(
            hashes,
            run_ids,
            mix64(chunks + chunk_offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
        )
        return mix64(hashes)

    def _load(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[widths]
