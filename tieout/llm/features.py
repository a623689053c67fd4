"""Text feature hashing and training data sampling for the linear classifiers."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tieout.llm.frames import Batches, map_batches, slice_batches, select_texts
from tieout.llm.linear import SparseRows
from tieout.llm.words import (
    PUNCTUATION_MASK,
    Runs,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)

FEATURE_BITS = 22
_STEM_LENGTHS = (4, 6)
_LENGTH_CLASSES = 8


class Occurrences(NamedTuple):
    """Parallel arrays of text row indices and feature codes, with one entry per occurrence."""

    rows: np.ndarray
    codes: np.ndarray


FeatureExtractor = Callable[[pa.Array, Runs], list[Occurrences]]


def vocabulary(texts: pa.Array, words: Runs) -> list[Occurrences]:
    """Extract word and stem features. Stems generalize to inflections not seen in training."""
    rows = offsets_to_segment_ids(words.offsets)
    stems = [
        Occurrences(rows[words.lengths > size], words.heads(size)[words.lengths > size])
        for size in _STEM_LENGTHS
    ]
    return [Occurrences(rows, words.hashes()), *stems]


def style(texts: pa.Array, words: Runs) -> list[Occurrences]:
    """Extract style features: punctuation, word shape (case and digits), consecutive repeated words and length."""
    punctuation = Runs.find(texts, PUNCTUATION_MASK)
    cased_words = Runs.find(texts)
    # Bits 5 to 7 of a byte distinguish digits, uppercase letters, lowercase letters and non-ASCII bytes.
    word_shapes = cased_words.heads(2) & np.uint64(0xE0E0)
    rows = offsets_to_segment_ids(words.offsets)
    hashes = words.hashes()
    repeat_rows = rows[2:][
        (hashes[2:] == hashes[1:-1])
        & (hashes[2:] == hashes[:-2])
        & (rows[2:] == rows[:-2])
    ]
    # Emit a "shorter than 2**k words" feature for every k at or above the text's length class.
    length_class = np.minimum(np.frexp(np.diff(words.offsets))[1], _LENGTH_CLASSES)
    classes_above = _LENGTH_CLASSES - length_class
    return [
        Occurrences(offsets_to_segment_ids(punctuation.offsets), punctuation.hashes()),
        Occurrences(offsets_to_segment_ids(cased_words.offsets), word_shapes),
        Occurrences(repeat_rows, np.zeros(len(repeat_rows), np.uint64)),
        Occurrences(
            offsets_to_segment_ids(counts_to_offsets(classes_above)),
            concat_ranges(length_class, classes_above),
        ),
    ]


def hashed_features(
    texts: pa.Array,
    extractors: Sequence[FeatureExtractor],
    mask: np.ndarray | None = None,
) -> SparseRows:
    """Return one sparse row per text, normalized for length as the square root of feature count over word count.

    If given, ``mask`` marks the features that the model has weights for, and all others are skipped.
    """
    words = Runs.find(pc.utf8_lower(texts))
    keys = []
    for namespace, (rows, codes) in enumerate(
        (group for extract in extractors for group in extract(texts, words)), 1
    ):
        columns = (
            mix64(mix64(codes) + np.uint64(namespace)) >> np.uint64(64 - FEATURE_BITS)
        ).astype(np.int64)
        selected = slice(None) if mask is None else mask[columns]
        keys.append(rows[selected] << FEATURE_BITS | columns[selected])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = (keys >> FEATURE_BITS).astype(np.int32)
    columns = (keys & (2**FEATURE_BITS - 1)).astype(np.int32)
    values = np.sqrt(counts / np.maximum(np.diff(words.offsets), 1)[rows]).astype(
        np.float32
    )
    return SparseRows(rows, columns, np.minimum(values, 1), len(texts))


def feature_mask(columns: np.ndarray) -> np.ndarray:
    """Build the ``mask`` argument of :func:`hashed_features` from feature indices."""
    mask = np.zeros(2**FEATURE_BITS, bool)
    mask[columns] = True
    return mask


class SampleLimit(NamedTuple):
    """Training sample limits: the maximum number of distinct labelled texts and their maximum total bytes."""

    texts: int = 12_000
    text_bytes: int = 32 * 2**20


def labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    targets: Sequence[str],
    extractors: Sequence[FeatureExtractor],
    limit: SampleLimit,
) -> tuple[SparseRows, np.ndarray]:
    """Return features and ``targets`` for a sample of untruncated labelled texts, ordered by text hash.

    Duplicate texts become one example with the maximum of their labels. Null labels are returned as NaN;
    rows with a null id or no labels are excluded.
    """
    aliases = [f"target_{index}" for index in range(len(targets))]
    targets_df = labels_df.select(
        "doc_id",
        *[
            labels_df[old].cast("double").alias(new)
            for old, new in zip(targets, aliases)
        ],
    )
    texts_df = select_texts(docs_df).withColumn("draw", xxhash64("text"))
    sample = (
        texts_df.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .join(targets_df.dropna("all", subset=aliases), "doc_id")
        .filter(col("bytes") <= limit.text_bytes)
        .groupBy("draw")
        .agg(*[F.max(name).alias(name) for name in ("doc_id", "bytes", *aliases)])
        .orderBy("draw")
        .limit(limit.texts)
        .toArrow()
    )
    sample = sample.filter(sample["bytes"].to_numpy().cumsum() <= limit.text_bytes)
    keys_df = docs_df.sparkSession.createDataFrame(sample.select(["doc_id", "draw"]))

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            features = hashed_features(batch["text"], extractors)
            offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
            columns, values = (
                pa.ListArray.from_arrays(offsets, part)
                for part in (features.columns, features.values)
            )
            yield pa.record_batch(
                {"draw": batch["draw"], "columns": columns, "values": values}
            )

    examples_df = (
        texts_df.join(broadcast(keys_df), ["doc_id", "draw"], "left_semi")
        .select("draw", "text")
        .distinct()
    )
    feature_table = map_batches(
        examples_df,
        extract_features,
        "draw bigint, columns array<int>, values array<float>",
    ).toArrow()
    sample_indices = np.searchsorted(
        sample["draw"].to_numpy(), feature_table["draw"].to_numpy()
    ).astype(np.int32)
    rows = np.repeat(
        sample_indices, pc.list_value_length(feature_table["columns"]).to_numpy()
    )
    # Concatenate with NumPy so that the memory is returned to the OS once the model is fitted.
    columns, values = (
        np.concatenate(
            [
                np.empty(0, dtype),
                *(chunk.flatten().to_numpy() for chunk in feature_table[name].chunks),
            ]
        )
        for name, dtype in (("columns", np.int32), ("values", np.float32))
    )
    return SparseRows(rows, columns, values, len(sample)), np.column_stack(
        [sample[name].to_numpy() for name in aliases]
    )
