"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Retrieval can miss passages, so verbatim n-grams are also looked up in an exact-match index.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tieout.llm.frames import (
    Batches,
    anti_join_documents,
    map_batches,
    slice_batches,
    text_hash,
    select_texts,
)
from tieout.llm.latent_space import BLOCK_WORDS, LatentSpace, Passages, fit_latent_space
from tieout.llm.words import counts_to_offsets, concat_ranges
from tieout.operators.skew import join_summary
from tieout.sources.workspace import materialize

_COSINE_BATCH_SIZE = 2**18
# The latent space separates this many benchmark passages well. Each further doubling lowers a leak's cosine similarity.
_DISTINCT_PASSAGES = 1024
_COSINE_PER_DOUBLING = 0.03
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, cosine double, overlap double, answer_found boolean"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    Attributes:
        latent_cosine: Minimum cosine similarity to an item passage for a passage to be a candidate. For large
            benchmarks, the effective threshold decreases with benchmark size.
        shared_weight: Minimum fraction of the item passage's TF-IDF weight that a candidate must also contain.
        overlap: A candidate is a leak if this fraction of the item's words appears in order, allowing gaps.
        overlap_with_answer: Overlap that is sufficient when the answer also appears verbatim.
        verbatim_words: Number of consecutive matching words that is sufficient for a leak. Such an n-gram, or an
            entire item that is shorter, is found regardless of cosine similarity.
        excerpt_words: Longer items are compared in excerpts of this length, so partial copies also count as leaks.
        min_words: Shorter items could match by chance, so they must appear verbatim together with their answer.
            If the combined length is still shorter, the answer must follow within this many words. A text that
            consists only of the item is also a leak, unless the item is a single word.
        closing_words: Number of trailing words to use as the answer when an item has none.
    """

    latent_cosine: float = 0.45
    shared_weight: float = 0.3
    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    verbatim_words: int = 13
    excerpt_words: int = 48
    min_words: int = 8
    closing_words: int = 4


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, storing one row of the DP table as an integer bit vector."""
    position_masks = {}
    for pos, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        if matches := row & position_masks.get(word, 0):
            row = ((row + matches) | (row - matches)) & full_mask
    return len(first) - row.bit_count()


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def _find_phrase_positions(words: list[int], phrase: list[int]) -> list[int]:
    """Return every start index of ``phrase`` in ``words``. The phrase must not be empty."""
    return [
        i
        for i, word in enumerate(words)
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    ]


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= _NGRAM_HASH_BASE
        hashes += words[offset : offset + len(hashes)]
    return hashes


def _passages_at(passages: Passages, positions: np.ndarray) -> np.ndarray:
    """Return the index of the last passage containing each word position."""
    return (
        np.searchsorted(
            passages.word_offsets[passages.text] + passages.start, positions, "right"
        )
        - 1
    )


class _NgramIndex:
    """Inverted index of all ``length``-word n-grams in the selected items, which must be at least that long."""

    def __init__(self, items: Passages, item_indices: np.ndarray, length: int):
        positions = concat_ranges(
            items.word_offsets[item_indices],
            np.diff(items.word_offsets)[item_indices] - length + 1,
        )
        hashes = _ngram_hashes(items.words, length)[positions]
        self.hashes, counts = np.unique(hashes, return_counts=True)
        self.length = length
        self.offsets = counts_to_offsets(counts)
        self.sought = _passages_at(items, positions[np.argsort(hashes)])
        # Prefilter on the hash prefix to reject nearly all corpus n-grams without a binary search.
        self.prefixes = np.zeros(2**22, bool)
        self.prefixes[self.hashes >> 42] = True

    def matches(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each passage where indexed n-grams start, with the item passages where the same n-grams start."""
        hashes = _ngram_hashes(passages.words, self.length)
        positions = np.flatnonzero(self.prefixes[hashes >> 42])
        ngram_ids = np.searchsorted(self.hashes, hashes[positions])
        is_match = self.hashes.take(ngram_ids, mode="clip") == hashes[positions]
        matched_passages, group_starts = np.unique(
            _passages_at(passages, positions[is_match]), return_index=True
        )
        for passage, ids in zip(
            matched_passages, np.split(ngram_ids[is_match], group_starts[1:])
        ):
            yield passage, np.unique(
                self.sought[
                    concat_ranges(
                        self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
                    )
                ]
            )


class _LeakDetector:
    """Indexes a block of benchmark items and searches batches of texts for them."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self.space, self.criteria = space, criteria
        self.item_ids = items["item_id"].combine_chunks()
        self.items, self.answers = (
            Passages.of(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self.directions = space.directions(self.items).T.copy()
        self.terms = np.sort(self.items.terms(), axis=1)
        self.terms[:, 1:][self.terms[:, 1:] == self.terms[:, :-1]] = 0
        self.weights = space.idf[self.terms].sum(axis=1)
        doublings = math.log2(max(space.focus_passages / _DISTINCT_PASSAGES, 1))
        self.least_cosine = criteria.latent_cosine - _COSINE_PER_DOUBLING * doublings
        ngram_lengths = np.minimum(
            np.diff(self.items.word_offsets), criteria.verbatim_words
        )
        self.indexes = [
            _NgramIndex(self.items, np.flatnonzero(ngram_lengths == n), n)
            for n in set(ngram_lengths.tolist()) - {0}
        ]

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match for each (row, item) pair that qualifies as a leak."""
        passages = Passages.of(batch["text"])
        best_matches = {}
        embeddings = self.space.directions(passages)
        candidates = chain(
            self._close(passages, embeddings), self._sharing_a_run(passages, embeddings)
        )
        for passage, item_passage, cosine in candidates:
            row = int(passages.text[passage])
            item = int(self.items.text[item_passage])
            match = self._verify(
                passages.words_of(row),
                passages.start[passage],
                item,
                self.items.start[item_passage],
            )
            if match:
                best_matches[row, item] = max(
                    (*match, cosine), best_matches.get((row, item), ())
                )
        rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        overlap, answer_found, cosine = (
            np.array(list(best_matches.values()), np.float64).reshape(-1, 3).T
        )
        key_columns = {name: batch[name].take(rows) for name in _ROW_KEY_COLUMNS} | {
            "item_id": self.item_ids.take(items)
        }
        return pa.record_batch(
            key_columns
            | {"cosine": cosine, "overlap": overlap, "answer_found": answer_found > 0}
        )

    def _sharing_a_run(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item passage, cosine) for each pair in which the same indexed n-gram starts."""
        for index in self.indexes:
            for passage, item_passages in index.matches(passages):
                cosines = embeddings[passage] @ self.directions[:, item_passages]
                yield from (
                    (passage, *match) for match in zip(item_passages, cosines.tolist())
                )

    def _close(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item passage, cosine) for each pair that meets the cosine and shared weight thresholds."""
        width = max(len(self.terms), 1)
        batch_size = max(_COSINE_BATCH_SIZE // width, 64)
        for start in range(0, len(embeddings), batch_size):
            cosines = (embeddings[start : start + batch_size] @ self.directions).ravel()
            candidates = np.flatnonzero(cosines >= self.least_cosine)
            passage = start + candidates // width
            item_passage = candidates % width
            # Encode corpus terms as even and item terms as odd, so a shared term sorts into an adjacent pair.
            merged_terms = np.sort(
                np.hstack(
                    [2 * passages.terms(passage), 2 * self.terms[item_passage] + 1]
                ),
                axis=1,
            )
            shared_idf = (
                self.space.idf[merged_terms[:, 1:] // 2]
                * (merged_terms[:, 1:] ^ merged_terms[:, :-1] == 1)
            ).sum(axis=1)
            mask = (
                shared_idf >= self.criteria.shared_weight * self.weights[item_passage]
            )
            yield from zip(
                passage[mask], item_passage[mask], cosines[candidates[mask]].tolist()
            )

    def _verify(
        self, text: np.ndarray, text_pos: int, item: int, item_pos: int
    ) -> tuple[float, bool] | None:
        """Align the item and text at the matched passages. Return (overlap, answer_found) for a leak, else None."""
        criteria = self.criteria
        words = self.items.words_of(item)
        if len(words) < criteria.min_words:
            return self._verify_short(
                text, text_pos, words.tolist(), self.answers.words_of(item).tolist()
            )
        excerpt_start = max(
            0,
            min(
                item_pos + BLOCK_WORDS - criteria.excerpt_words // 2,
                len(words) - criteria.excerpt_words,
            ),
        )
        excerpt = words[excerpt_start : excerpt_start + criteria.excerpt_words].tolist()
        answer = (
            self.answers.words_of(item).tolist()
            or words[-criteria.closing_words :].tolist()
        )
        expected_pos = text_pos - (item_pos - excerpt_start)
        margin = 2 * BLOCK_WORDS
        start = max(0, expected_pos - margin)
        end = expected_pos + len(excerpt) + margin

        window = text[start:end].tolist()
        ngram_len = criteria.verbatim_words
        lcs_len = lcs_length(excerpt, window)
        overlap = lcs_len / len(excerpt)
        strong_match = overlap >= criteria.overlap or (
            lcs_len >= ngram_len
            and _ngrams(excerpt, ngram_len) & _ngrams(window, ngram_len)
        )
        if not strong_match and overlap < criteria.overlap_with_answer:
            return None
        answer_window = text[start : end + margin + len(answer)].tolist()
        answer_found = bool(_find_phrase_positions(answer_window, answer))
        return (overlap, answer_found) if answer_found or strong_match else None

    def _verify_short(
        self, text: np.ndarray, text_pos: int, words: list[int], answer: list[int]
    ) -> tuple[float, bool] | None:
        """Variant of ``_verify`` for items too short for a match on their words alone to confirm a leak."""
        min_words = self.criteria.min_words
        margin = 4 * BLOCK_WORDS + len(words) + len(answer)
        window = text[
            max(0, text_pos - margin) : text_pos + BLOCK_WORDS + margin
        ].tolist()
        for item_pos, answer_pos in (
            product(
                _find_phrase_positions(window, words),
                _find_phrase_positions(window, answer),
            )
            if answer
            else ()
        ):
            gap = answer_pos - (item_pos + len(words))
            is_disjoint = gap >= 0 or answer_pos + len(answer) <= item_pos
            if 0 <= gap < min_words or (
                is_disjoint and len(words) + len(answer) >= min_words
            ):
                return 1.0, True
        return (1.0, False) if len(text) == len(words) > 1 and window == words else None


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 64,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return one row per pair of a ``docs`` row and a ``benchmark`` item (``item_id``, ``text``) that it leaks.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the latent ``cosine`` similarity of the best match, its
    longest common subsequence ``overlap``, and ``answer_found``. The benchmark may have an ``answer`` column. Case
    and punctuation are ignored, and null or empty texts on either side never match.

    Items are broadcast in blocks of about ``block_bytes``, and each block is compared with every corpus passage
    within its partition, so no corpus text is shuffled and every candidate is checked.
    """
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    items = benchmark.select(
        col("item_id").cast("bigint"), "text", coalesce(answer, lit("")).alias("answer")
    ).filter("text != ''")
    items, texts = materialize(items.distinct()), select_texts(docs, text_hash())
    broadcast = docs.sparkSession.sparkContext.broadcast
    space_bc = broadcast(
        fit_latent_space(texts.select("text"), items.select("text"), rank)
    )

    def find_block_leaks(block_bc: Broadcast) -> DataFrame:
        def scan_batches(batches: Batches) -> Batches:
            if len(block_bc.value):
                yield from map(
                    _LeakDetector(block_bc.value, space_bc.value, criteria).leaks,
                    slice_batches(batches),
                )

        leaks_df = materialize(map_batches(texts, scan_batches, _LEAK_SCHEMA))
        block_bc.destroy()
        return leaks_df

    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64(*items.columns), num_blocks)
    return reduce(
        DataFrame.union,
        (
            find_block_leaks(broadcast(items.filter(block_id == n).toArrow()))
            for n in range(num_blocks)
        ),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the ``leaked_items`` count and the best match for each row of ``docs``.

    The match has the columns of :func:`find_leaks`, which are null for clean documents except for ``text_hash``.
    Duplicate rows and rows with a null id are checked like any other.
    Ties are broken by the largest item id. Long texts are searched in full, and other columns are ignored.
    An empty benchmark marks every document clean, and empty ``docs`` gives an empty result.
    """
    best_match = F.max(struct("overlap", "answer_found", "cosine", "item_id")).alias(
        "best"
    )
    summary_df = (
        find_leaks(docs, benchmark, criteria)
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(count_distinct("item_id").alias("items"), best_match)
    )
    return join_summary(
        select_texts(docs, text_hash()).select(_ROW_KEY_COLUMNS),
        summary_df,
        _ROW_KEY_COLUMNS,
        "left",
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS leaked_items",
        "best.*",
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the rows of ``docs`` with no match from :func:`find_leaks`, preserving duplicates and all columns."""
    return anti_join_documents(docs, find_leaks(docs, benchmark, criteria))
