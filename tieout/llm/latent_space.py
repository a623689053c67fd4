"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD.

Each text is split into blocks of :data:`BLOCK_WORDS` words, and each pair of adjacent blocks forms a passage. Words
are hashed into a fixed number of terms, so model size is independent of corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tieout.llm.frames import Batches, slice_batches, sum_over_tasks
from tieout.llm.words import (
    Runs,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

BLOCK_WORDS = 12
TERMS = 2**16
# Term 0 pads the unused slots of a block and has zero weight.
_PADDING_TERM = 0
_OVERSAMPLING = 8
_WHITENING_FLOOR = 0.1
_CHUNK_ROWS = 512
_RARE_TERM_THRESHOLD = 24


class Passages(NamedTuple):
    """The passages of a batch of texts. Passage ``i`` spans blocks ``first[i]`` and ``first[i] + 1``.

    ``words`` holds all word hashes in order, and ``blocks`` holds one row of distinct terms per block. Passage ``i``
    belongs to text ``text[i]`` and starts at word index ``start[i]``. Texts without words have no passages.
    """

    words: np.ndarray
    word_offsets: np.ndarray
    blocks: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into passages, treating lowercased alphanumeric runs as words."""
        runs = Runs.find(pc.utf8_lower(texts))
        hashes = runs.hashes()
        lengths = np.diff(runs.offsets)
        block_counts = np.where(
            lengths > 0, np.maximum(-(-lengths // BLOCK_WORDS), 2), 0
        )
        block_offsets = counts_to_offsets(block_counts)
        blocks = np.zeros((block_offsets[-1], BLOCK_WORDS), np.int32)
        blocks.ravel()[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, lengths)] = (
            np.maximum(hashes & np.uint64(TERMS - 1), 1)
        )
        blocks.sort(axis=1)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = _PADDING_TERM

        counts = np.maximum(block_counts - 1, 0)
        first_blocks = concat_ranges(block_offsets[:-1], counts)
        word_starts = BLOCK_WORDS * concat_ranges(0, counts)
        return cls(
            hashes,
            runs.offsets,
            blocks,
            first_blocks,
            offsets_to_segment_ids(counts_to_offsets(counts)),
            word_starts,
        )

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term ids per selected passage."""
        return np.hstack(
            [self.blocks[self.first[indices]], self.blocks[self.first[indices] + 1]]
        )

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the passage-term matrix by ``term_vectors``, summing the term vectors of each passage."""
        sums = np.empty((len(self.blocks), term_vectors.shape[1]), np.float32)
        for i in range(0, len(sums), _CHUNK_ROWS):
            term_vectors.take(self.blocks[i : i + _CHUNK_ROWS].T, axis=0).sum(
                axis=0, out=sums[i : i + _CHUNK_ROWS]
            )
        return sums.take(self.first, axis=0) + sums.take(self.first + 1, axis=0)

    def add_transposed_times(
        self, passage_vectors: np.ndarray, acc: np.ndarray
    ) -> None:
        """Multiply the transposed passage-term matrix by ``passage_vectors`` and add the result to ``acc`` in place."""
        block_vectors = np.zeros(
            (len(self.blocks), passage_vectors.shape[1]), np.float32
        )
        block_vectors[self.first] = passage_vectors
        block_vectors[1:] += block_vectors[:-1].copy()
        postings = np.sort(
            (
                self.blocks.astype(np.int64) << 32
                | np.arange(len(self.blocks))[:, None]
            ).ravel()
        )
        block_ids = postings & (2**32 - 1)
        term_counts = np.bincount(self.blocks.ravel(), minlength=TERMS)
        offsets = counts_to_offsets(term_counts)
        term_counts[_PADDING_TERM] = 0
        for term in np.flatnonzero(term_counts > _RARE_TERM_THRESHOLD):
            acc[term] += block_vectors.take(
                block_ids[offsets[term] : offsets[term + 1]], axis=0
            ).sum(axis=0)
        # There are many rare terms, so group them by frequency and use one vectorized sum per group.
        for count in range(1, _RARE_TERM_THRESHOLD + 1):
            terms = np.flatnonzero(term_counts == count)
            acc[terms] += block_vectors.take(
                block_ids[offsets[terms] + np.arange(count)[:, None]], axis=0
            ).sum(axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: per-term ``idf``, the top ``singular_values``, and IDF-weighted ``term_vectors``.

    The components are whitened over the corpus. Typical passages are then distributed isotropically, so high
    cosine similarity indicates more than a shared language. ``focus_passages`` is the approximate number of
    passages that the components must distinguish.
    """

    idf: np.ndarray
    singular_values: np.ndarray
    term_vectors: np.ndarray
    focus_passages: float

    def directions(self, passages: Passages) -> np.ndarray:
        """Return L2-normalized passage embeddings, whose dot products are cosine similarities."""
        vectors = passages.times(self.term_vectors)
        return (
            vectors
            / np.sqrt(np.maximum(np.einsum("pk,pk->p", vectors, vectors), 1e-20))[
                :, None
            ]
        )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalize the columns of a tall matrix in place. Columns beyond its rank are set to zero."""
    chunks = np.array_split(matrix, 32)
    eigvecs, eigvals, _ = np.linalg.svd(
        sum(chunk.T.astype(np.float64) @ chunk for chunk in chunks)
    )
    scales = np.divide(
        1,
        np.sqrt(eigvals),
        out=np.zeros_like(eigvals),
        where=eigvals > 1e-12 * eigvals[0],
    )
    for chunk in chunks:
        chunk[:] = chunk @ (eigvecs * scales)
    return matrix


def fit_latent_space(
    corpus: DataFrame, focus: DataFrame, rank: int = 64, focus_weight: float = 4.0
) -> LatentSpace:
    """Fit a truncated SVD to the TF-IDF passages of two DataFrames of non-null ``text``, in three passes over both.

    The ``focus`` passages are upweighted so that their total weight is ``focus_weight`` times that of the corpus.
    The top components then distinguish them from each other and from typical text, which components
    fitted to the corpus alone would not.

    For the passage-term matrix ``A``, the first pass counts terms, the second finds the range of ``A'A`` times a
    random matrix, and the third projects ``A`` onto that range. ``A`` is never materialized.
    """

    def count_terms(batches: Batches) -> np.ndarray:
        counts = np.zeros(TERMS)
        for batch in slice_batches(batches):
            counts += np.bincount(
                Passages.of(batch["text"]).blocks.ravel(), minlength=TERMS
            )
        return counts

    def aggregate_inputs(
        summarize: Callable[[Batches], np.ndarray], *shape: int
    ) -> list[np.ndarray]:
        return [sum_over_tasks(texts, summarize, shape) for texts in (corpus, focus)]

    corpus_sums, focus_sums = aggregate_inputs(count_terms, TERMS)
    term_counts = corpus_sums + focus_sums
    focus_passages = float(focus_sums.sum()) / BLOCK_WORDS
    idf = np.log1p(term_counts.sum() / BLOCK_WORDS / (term_counts + 1))
    idf[_PADDING_TERM] = 0
    focus_scale = max(
        1.0,
        focus_weight
        * float(corpus_sums @ idf**2)
        / max(float(focus_sums @ idf**2), 1.0),
    )
    sketch_dim = rank + _OVERSAMPLING
    broadcast = corpus.sparkSession.sparkContext.broadcast

    def compute_sketch(batches: Batches) -> np.ndarray:
        random_matrix = (
            np.random.default_rng(0).standard_normal((TERMS, sketch_dim), np.float32)
            * idf[:, None]
        )
        acc = np.zeros_like(random_matrix)
        for batch in slice_batches(batches):
            passages = Passages.of(batch["text"])
            passages.add_transposed_times(passages.times(random_matrix), acc)
        return np.multiply(acc, idf[:, None], out=acc)

    corpus_sums, focus_sums = aggregate_inputs(compute_sketch, TERMS, sketch_dim)
    corpus_sums += np.multiply(focus_sums, focus_scale, out=focus_sums)
    basis = broadcast(
        np.multiply(_orthonormalize(corpus_sums), idf[:, None], out=corpus_sums)
    )

    def compute_projected_gram(batches: Batches) -> np.ndarray:
        gram_matrix = np.zeros((sketch_dim, sketch_dim))
        for batch in slice_batches(batches):
            projected = Passages.of(batch["text"]).times(basis.value)
            gram_matrix += projected.T @ projected
        return gram_matrix

    corpus_sums, focus_sums = aggregate_inputs(
        compute_projected_gram, sketch_dim, sketch_dim
    )
    rotation, eigvals, _ = np.linalg.svd(corpus_sums + focus_scale * focus_sums)
    rotation = rotation[:, :rank]
    principal_axes, variances, _ = np.linalg.svd(rotation.T @ corpus_sums @ rotation)
    whitening = principal_axes / np.sqrt(
        variances + _WHITENING_FLOOR * variances.mean() + 1e-9
    )
    return LatentSpace(
        idf,
        np.sqrt(eigvals[:rank]),
        basis.value @ (rotation @ whitening),
        focus_passages,
    )
