"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    split,
    struct,
    xxhash64,
)

from tieout.session import add_package_to_worker_path
from tieout.sources.workspace import materialize

BROADCAST_KEYS_SETTING = "spark.tieout.broadcastKeys"
_DEFAULT_BROADCAST_KEYS = 1_000_000
BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SUMMARY_TASK_BYTES = 256 * 2**20
_STRIPE_VALUES = 2**14

Batches = Iterator[pa.RecordBatch]


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null texts with empty strings."""
    return docs_df.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def text_hash() -> Column:
    """Return a ``text_hash`` column to distinguish rows with duplicate or null ids."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def bigint_array_literal(values: Iterable[int]) -> Column:
    """Build a non-empty ``array<bigint>`` literal, sent to the JVM as a single string regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and set an Arrow batch byte limit if the session has none.

    With Spark's default, the JVM and Python sides of every task would hold several copies of 10,000 documents.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the workers."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def filter_by_text(
    docs_df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by a text predicate, treating null as empty. Avoids a shuffle and sends only the text to Python."""
    _prepare_workers(docs_df.sparkSession)

    @arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(batch["text"])
            for batch in slice_batches(iter([pa.record_batch({"text": texts})]))
        ]
        return pa.array(np.concatenate([np.empty(0, bool), *masks]))

    return docs_df.filter(matches_predicate(coalesce("text", lit(""))))


def slice_batches(batches: Batches, text_bytes: int = 2**20) -> Batches:
    """Split batches at row boundaries into slices of about ``text_bytes`` to bound per-task working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        _, starts, counts = np.unique(
            (sizes.cumsum() - sizes) // text_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
        # Workers are reused across tasks, and Arrow's pool would retain freed memory that NumPy cannot reuse.
        pa.default_memory_pool().release_unused()


def sum_over_tasks(
    df: DataFrame, summarize: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Return the float32 sum of the fixed-size arrays that ``summarize`` computes from each task's rows.

    Small partitions are coalesced to keep the arrays small relative to the input. The arrays are summed
    in chunks (stripes) on the executors, and only the total is collected to the driver.
    """

    def encode_stripe(stripe: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"stripe": [stripe], "values": [values.astype(np.float32).tobytes()]}
        )

    def summarize_partition(batches: Batches) -> Batches:
        summary = summarize(batches).ravel()
        for start in range(0, len(summary), _STRIPE_VALUES):
            if (values := summary[start : start + _STRIPE_VALUES]).any():
                yield encode_stripe(start, values)

    def decode_stripes(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for stripe, values in zip(batch["stripe"].to_pylist(), batch["values"]):
                yield stripe, np.frombuffer(values.as_buffer(), np.float32)

    def sum_stripes(batches: Batches) -> Batches:
        sums = {}
        for stripe, values in decode_stripes(batches):
            sums[stripe] = np.add(sums.get(stripe, 0), values, dtype=np.float64)
        yield from (encode_stripe(stripe, values) for stripe, values in sums.items())

    input_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(input_bytes // _SUMMARY_TASK_BYTES, 2**30),
    )
    schema = "stripe bigint, values binary"
    sums_df = map_batches(
        map_batches(df.coalesce(num_tasks), summarize_partition, schema).repartition(
            "stripe"
        ),
        sum_stripes,
        schema,
    )
    total = np.zeros(shape, np.float32)
    for stripe, values in decode_stripes(sums_df.toArrow().to_batches()):
        total.ravel()[stripe : stripe + len(values)] = values
    return total


def broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of fixed-width keys to broadcast. This affects performance only, not results."""
    return int(spark.conf.get(BROADCAST_KEYS_SETTING, str(_DEFAULT_BROADCAST_KEYS)))


def broadcast_if_small(keys_df: DataFrame, num_keys: int) -> DataFrame:
    """Add a broadcast hint to a table of ``num_keys`` fixed-width keys if it is small enough; else it is shuffled."""
    return (
        broadcast(keys_df)
        if num_keys <= broadcast_keys(keys_df.sparkSession)
        else keys_df
    )


def _filter_by_document_keys(
    docs_df: DataFrame, keys_df: DataFrame, num_keys: int, how: str
) -> DataFrame:
    """Semi- or anti-join each ``document`` on ``doc_id`` and ``text_hash`` against at most ``num_keys`` keys."""
    keyed_docs_df = docs_df.select(
        "doc_id", text_hash(), struct("*").alias("document")
    ).alias("row")
    keys_df = broadcast_if_small(keys_df.select("doc_id", "text_hash"), num_keys).alias(
        "listed"
    )
    return keyed_docs_df.join(
        keys_df,
        expr("row.doc_id <=> listed.doc_id AND row.text_hash = listed.text_hash"),
        how,
    )


def anti_join_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the full documents whose (``doc_id``, ``text_hash``) is not in the materialized ``keys_df``."""
    return _filter_by_document_keys(
        docs_df, keys_df, keys_df.count(), "left_anti"
    ).select("document.*")


def filter_by_verdict(
    docs_df: DataFrame, verdicts_df: DataFrame, condition: Column
) -> DataFrame:
    """Return the documents, with all their columns, for which ``condition`` holds in ``verdicts_df``.

    The join keys are ``doc_id`` (null-safe) and ``text_hash``, and rows are deduplicated on that pair.
    Only rejected and duplicate keys are joined, so the texts are not shuffled as long as those keys are few.
    """
    grouped_df = verdicts_df.groupBy("doc_id", "text_hash").agg(
        bool_and(condition).alias("keep"), F.count("*").alias("rows")
    )
    flagged_df = materialize(grouped_df.filter("NOT keep OR rows > 1"))
    num_flagged, num_duplicate_keys = flagged_df.agg(
        F.count("*"), count_if("keep")
    ).first()
    filtered_df = _filter_by_document_keys(
        docs_df, flagged_df, num_flagged, "left_anti"
    )
    if num_duplicate_keys:
        duplicates_df = _filter_by_document_keys(
            docs_df, flagged_df.filter("keep"), num_duplicate_keys, "left_semi"
        )
        filtered_df = filtered_df.union(
            duplicates_df.dropDuplicates(["doc_id", "text_hash"])
        )
    return filtered_df.select("document.*")
