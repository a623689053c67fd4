"""Document tokenization and splitting into pieces that fit a training sequence."""

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tieout.llm.frames import Batches, map_batches, slice_batches, select_texts
from tieout.llm.words import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

_SLICE_BYTES = 3 * 2**20
_WORDS_AT_ONCE = 2**10
_REMEMBERED_BYTES = 32 * 2**20
# A tokenizer is treated as whitespace-insensitive if these encode to the same ids whole and word by word.
_SPACING_PROBES = ("Two words, it 's 1 2 - -", " a\tb\n\nc\r\nd \x0b\x0c e ", "e ́ . .")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when the tokenizer is whitespace-insensitive."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = all(
            self._encode_text(text)
            == [token for word in text.split() for token in self._encode_text(word)]
            for text in _SPACING_PROBES
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, without special tokens, and each text's offset into them."""
        if not self._by_word:
            id_lists = pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], self._ids.type
            )
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words, word_offsets = split_words(texts.cast(pa.string()))
        id_lists = self._ids_of(words.dictionary).take(words.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[word_offsets]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. The cache is bounded but never evicts, as common words appear early."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batch_starts = range(0, len(new_words), _WORDS_AT_ONCE)
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode_words(new_words.slice(start, _WORDS_AT_ONCE))
                    for start in batch_starts
                ),
            ]
        )
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


# Each worker process reuses its encoder and word cache across tasks.
_get_encoder = lru_cache(maxsize=1)(CachingEncoder)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns the columns of :data:`PIECE_SCHEMA`: the zero-based ``piece`` index, its ``start`` token offset in the
    document, its ``length``, and the CRC-32 of its ids as little-endian int32. ``with_ids`` adds the ``ids`` column.
    An empty or null text yields one piece containing only ``eos_id``. Duplicate rows each yield their own pieces.
    Null ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            pieces = _tokenize_batch(batch, broadcast_json.value, capacity, eos_id)
            yield pieces if with_ids else pieces.drop_columns("ids")

    return map_batches(
        select_texts(docs),
        tokenize_batches,
        PIECE_SCHEMA + ", ids array<int>" * with_ids,
    )


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer_json: str, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids, offsets = _get_encoder(tokenizer_json).encode(batch["text"])
    ids, token_counts = (
        np.insert(ids, offsets[1:], eos_id).astype("<i4"),
        np.diff(offsets).astype(np.int64) + 1,
    )
    piece_counts = -(-token_counts // capacity)
    row_ids = offsets_to_segment_ids(counts_to_offsets(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        token_counts[row_ids] - piece_indices * capacity, capacity
    )
    piece_offsets = counts_to_offsets(piece_lengths)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_ids),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in zip(piece_offsets, piece_offsets[1:])
            ],
            "ids": pa.ListArray.from_arrays(piece_offsets, ids),
        }
    )
