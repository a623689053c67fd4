"""Score a corpus with the context-mixing model and an exact unigram baseline."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from tieout.llm.context_mixing import score_with_mixing_model, train_mixing_model
from tieout.llm.frames import (
    BATCH_BYTES,
    Batches,
    broadcast_keys,
    map_batches,
    slice_batches,
    select_texts,
)
from tieout.llm.words import counts_to_offsets, offsets_to_segment_ids, split_words
from tieout.sources.workspace import materialize, create_scratch_folder, scratch_scope

_POSTINGS_PER_ROW = 4096
# Byte budget for the broadcast vocabulary, and the per-word overhead of an offset and a score.
_COMMON_BYTES, _WORD_OVERHEAD = 8 * 2**20, 12


def score_documents(
    docs: DataFrame, held_out: Column, smoothing: float = 0.1
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns
    per ``doc_id``:

    - ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens);
    - ``base_score``, the log10 probability of the tokens under the smoothed unigram model;
    - ``score``, the log10 probability of the text under the context-mixing model, and its ``bits_per_byte``.

    An empty or null text contains only the end token. A null ``held_out`` is treated as true. Rows with the
    same id, including a null id, are aggregated into one document: their counts and scores are summed, and
    the document is held out only if all of its rows are.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs, coalesce(held_out, lit(True)).alias("held_out"))
    train_texts = texts.filter("NOT held_out")
    mixing_scores = _materialize_mixing_scores(texts.filter("held_out"), train_texts)
    counts = materialize(word_counts(train_texts))
    total_words, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    n_end_tokens = train_texts.count()
    denominator = (
        total_words + n_end_tokens + smoothing * (vocab_size + (n_end_tokens > 0) + 1)
    )

    def score_token(count: Column) -> list[Column]:
        probability = (count + smoothing) / denominator
        return [
            (count > 0).cast("int").alias("n_known"),
            log10(probability).alias("base_score"),
        ]

    common_words = (
        _common_words(counts).select("word", *score_token(col("count"))).drop("n_known")
    )
    common_words = docs.sparkSession.sparkContext.broadcast(
        common_words.toArrow().combine_chunks()
    )
    postings = _postings(texts, common_words).join(
        counts.hint("shuffle_hash"), "word", "left"
    )
    postings = postings.select("doc_ids", *score_token(coalesce("count", lit(0))))
    end_tokens = texts.select(
        "doc_id", "held_out", lit(1).alias("n_tokens"), *score_token(lit(n_end_tokens))
    )
    partial_scores = (
        postings.withColumn("doc_id", explode("doc_ids"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_tokens"),
            *[F.sum(name).alias(name) for name in ("n_known", "base_score")],
        )
        .unionByName(_score_common_words(texts, common_words))
        .unionByName(end_tokens, allowMissingColumns=True)
        .unionByName(mixing_scores, allowMissingColumns=True)
    )
    return partial_scores.groupBy("doc_id").agg(
        bool_and("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        lit(total_words + n_end_tokens).cast("bigint").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
        (F.sum("bits") / F.sum("coded_bytes")).alias("bits_per_byte"),
    )


def _materialize_mixing_scores(
    held_out_texts: DataFrame, train_texts: DataFrame
) -> DataFrame:
    """Materialize the context-mixing scores, releasing the model's scratch space as soon as they are written."""
    path = f"{create_scratch_folder(train_texts.sparkSession)}/scores"
    with scratch_scope():
        scores = score_with_mixing_model(
            held_out_texts, train_mixing_model(train_texts), with_training=True
        )
        scores.write.parquet(path)
    return train_texts.sparkSession.read.schema(scores.schema).parquet(path)


def word_counts(docs: DataFrame) -> DataFrame:
    """Return the exact ``count`` of every ``word``."""

    def count_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            words, _ = split_words(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {
                    "word": words.dictionary,
                    "count": np.bincount(words.indices.to_numpy()),
                }
            )

    partial_counts = map_batches(
        select_texts(docs).select("text"), count_words, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _common_words(counts: DataFrame) -> DataFrame:
    """Select the most frequent words that fit within ``_COMMON_BYTES`` and ``spark.tieout.broadcastKeys``.

    The limits hold for any corpus size. Words are selected by log-scale frequency bucket (four buckets per
    doubling) to avoid sorting or collecting the vocabulary.
    """
    bucket = floor(4 * log2("count"))
    entry_bytes = octet_length("word") + _WORD_OVERHEAD
    bucket_stats = (
        counts.groupBy(bucket).agg(F.count("*"), F.sum(entry_bytes)).collect()
    )
    words_left = broadcast_keys(counts.sparkSession)
    bytes_left = _COMMON_BYTES
    for bucket_id, n_words, n_bytes in sorted(bucket_stats, reverse=True):
        words_left = words_left - n_words
        bytes_left = bytes_left - n_bytes
        if words_left < 0 or bytes_left < 0:
            return counts.filter(bucket > bucket_id)
    return counts


def _score_common_words(texts: DataFrame, common_words: Broadcast) -> DataFrame:
    """Sum each text's ``n_tokens``, ``n_known`` and ``base_score`` over ``common_words``, without a shuffle."""

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            scores = common_words.value["base_score"].take(
                pc.index_in(words.dictionary, common_words.value["word"])
            )
            scores = scores.take(words.indices)
            row_indices = offsets_to_segment_ids(offsets)[scores.is_valid().to_numpy()]
            counts = np.bincount(row_indices, minlength=len(batch))
            sums = pa.array(
                np.bincount(row_indices, scores.drop_null().to_numpy(), len(batch)),
                pa.float64(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "n_known": counts,
                    "base_score": sums,
                }
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
    return map_batches(texts.select("doc_id", "text"), score_batches, schema)


def _postings(texts: DataFrame, common_words: Broadcast) -> DataFrame:
    """Build per-batch posting lists: each ``word`` not in ``common_words``, with the ``doc_ids`` of its occurrences.

    The remaining vocabulary is unbounded, so it needs a shuffle join rather than a broadcast. Posting lists
    keep that join smaller than one row per occurrence would.
    """

    def build_postings(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            word_ids = words.indices.to_numpy()
            is_rare = (
                ~pc.is_in(words.dictionary, common_words.value["word"])
                .to_numpy(zero_copy_only=False)
                .take(word_ids)
            )
            word_ids = word_ids[is_rare]
            postings = np.sort(
                word_ids.astype(np.int64) << 32
                | offsets_to_segment_ids(offsets)[is_rare]
            )
            is_boundary = np.zeros(len(postings) + 1, bool)
            is_boundary[counts_to_offsets(np.bincount(word_ids))] = is_boundary[
                ::_POSTINGS_PER_ROW
            ] = True
            list_offsets = np.flatnonzero(is_boundary)
            doc_ids = pa.ListArray.from_arrays(
                list_offsets, batch["doc_id"].take(postings.astype(np.int32))
            )
            yield pa.record_batch(
                {
                    "word": words.dictionary.take(postings[list_offsets[:-1]] >> 32),
                    "doc_ids": doc_ids,
                }
            )

    return map_batches(
        texts.select("doc_id", "text"),
        build_postings,
        "word string, doc_ids array<bigint>",
    )
