"""Exact text deduplication using an extendible hash index on shared storage."""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tieout.llm.frames import (
    broadcast_if_small,
    bigint_array_literal,
    filter_by_verdict,
    select_texts,
)
from tieout.sources.workspace import materialize, create_scratch_folder

_MAX_DEPTH = 20
_ENTRY_BYTES = 96
_SMALL_BUCKET_BYTES = 2**18
_DUPLICATE_SALT_COUNT = 16
_BUCKET_BYTES = 128 * 2**20
_MAX_HOT_KEYS = 2**18


class BucketDirectory(NamedTuple):
    """Maps the first ``depth`` bits of a key to its bucket. Each bucket covers a contiguous key range."""

    depth: int
    buckets: list[int]

    @classmethod
    def grow(cls, prefix_sizes: list[int], capacity: int) -> Self:
        """Split overfull buckets on their next bit, doubling the directory whenever they are at its global depth.

        ``prefix_sizes`` holds the bytes under each prefix at the maximum depth. A bucket that is
        still overfull at that depth simply holds longer chains.
        """
        offsets = [0, *accumulate(prefix_sizes)]
        # Each bucket is identified by the first maximum-depth prefix in its range.
        depth, width, slots, overfull = 0, len(prefix_sizes), [0], [0]
        while width > 1 and (
            overfull := [
                i for i in overfull if offsets[i + width] - offsets[i] > capacity
            ]
        ):
            depth, width = depth + 1, width // 2
            slots = [bucket for bucket in slots for _ in range(2)]
            for bucket in overfull:
                slots[bucket // width + 1] = bucket + width
            overfull = [
                child for bucket in overfull for child in (bucket, bucket + width)
            ]
        bucket_ids = {
            bucket: bucket_id for bucket_id, bucket in enumerate(dict.fromkeys(slots))
        }
        return cls(depth, [bucket_ids[bucket] for bucket in slots])

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket id for ``key``."""
        return bigint_array_literal(self.buckets)[_key_prefix(key, self.depth)].cast(
            "int"
        )


@dataclass(frozen=True)
class DuplicateKeys:
    """The ``keys`` shared by multiple rows, and the ``hot`` subset with each key's number of salt values (``lanes``).

    All other keys have one salt value. Joining on key and salt (``lane``) spreads large duplicate groups across tasks.
    """

    keys: DataFrame
    count: int
    hot: DataFrame

    @classmethod
    def of(cls, sizes_df: DataFrame, lane_bytes: int) -> Self:
        """Build from one row per ``key``, where ``load`` is the total size of that key's rows in bytes.

        The byte budget per salt value is at least a fixed fraction of the total, which caps the number of hot keys.
        """
        count, total_bytes = sizes_df.agg(F.count("*"), F.sum("load")).first()
        num_salts = ceil(
            col("load") / max(lane_bytes, (total_bytes or 0) / _MAX_HOT_KEYS)
        )
        return cls(
            sizes_df.select("key"),
            count,
            broadcast(
                sizes_df.filter(num_salts > 1).select("key", num_salts.alias("lanes"))
            ),
        )

    def rows_of(self, texts_df: DataFrame) -> DataFrame:
        """Return the rows that have a duplicate key, with their salt in ``lane``."""
        salt = coalesce(pmod(xxhash64("doc_id"), col("lanes")), lit(0))
        salted_df = (
            texts_df.join(self.hot, "key", "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )
        return salted_df.join(
            broadcast_if_small(self.in_every_lane(self.keys), self.count),
            ["key", "lane"],
            "left_semi",
        )

    def in_every_lane(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (``lane``) of its key."""
        salt = explode(sequence(lit(0), coalesce(col("lanes") - 1, lit(0))))
        return df.join(self.hot, "key", "left").withColumn("lane", salt).drop("lanes")


@dataclass(frozen=True)
class HashIndex:
    """A hash index with one entry per distinct text, stored as one file per bucket and sorted by key.

    Each entry has ``bucket``, ``key``, ``chain`` (its position in the key's collision chain),
    ``keep_id``, ``group_size`` and ``text_sha256``. The ``text`` itself is stored only for keys shared by
    multiple rows, since only those need a byte comparison.
    """

    directory: BucketDirectory
    key_bits: int
    entries: DataFrame
    shared_keys: DuplicateKeys

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        folder: str,
        bucket_bytes: int = _BUCKET_BYTES,
        key_bits: int = 64,
    ) -> Self:
        """Build an index of ``docs_df`` in a new ``folder``.

        Buckets split when they exceed ``bucket_bytes``, or earlier if cores would otherwise be idle.
        A smaller ``key_bits`` causes more hash collisions but produces the same groups.
        """
        spark = docs_df.sparkSession
        texts_df = _with_hash_key(docs_df, key_bits)
        key_stats_df = materialize(
            texts_df.select(
                "key",
                "doc_id",
                octet_length("text").alias("bytes"),
                sha2("text", 256).alias("digest"),
            )
            .groupBy("key")
            .agg(
                F.count("*").alias("rows"),
                *[F.max(name).alias(name) for name in ("doc_id", "bytes", "digest")],
            )
        )
        entry_bytes = _ENTRY_BYTES + when(
            col("rows") > 1, col("bytes").cast("bigint")
        ).otherwise(0)
        total_bytes = key_stats_df.agg(F.sum(entry_bytes)).first()[0] or 0
        capacity = min(
            bucket_bytes,
            max(
                total_bytes // spark.sparkContext.defaultParallelism,
                _SMALL_BUCKET_BYTES,
            ),
        )
        max_depth = min(_MAX_DEPTH, math.ceil(total_bytes / capacity).bit_length() + 3)
        sizes = dict(
            key_stats_df.groupBy(_key_prefix(col("key"), max_depth))
            .agg(F.sum(entry_bytes))
            .collect()
        )
        directory = BucketDirectory.grow(
            [sizes.get(prefix, 0) for prefix in range(2**max_depth)], capacity
        )

        group_bytes = col("rows") * (col("bytes") + _ENTRY_BYTES)
        key_stats_df.filter("rows > 1").select(
            "key", group_bytes.alias("load")
        ).write.parquet(f"{folder}/shared_keys")
        shared_keys = DuplicateKeys.of(
            spark.read.parquet(f"{folder}/shared_keys"), bucket_bytes
        )
        # Pre-aggregate duplicates with a salt so that even the largest group sends only a few rows to its bucket.
        preaggregated_df = (
            shared_keys.rows_of(texts_df)
            .groupBy(
                "key",
                "text",
                pmod(xxhash64("doc_id"), _DUPLICATE_SALT_COUNT).alias("salt"),
            )
            .agg(F.count("*").alias("rows"), F.max("doc_id").alias("doc_id"))
        )
        bucketed_df = (
            key_stats_df.filter("rows = 1")
            .unionByName(preaggregated_df, allowMissingColumns=True)
            .withColumn("bucket", directory.bucket_of(col("key")))
            .repartitionById(max(directory.buckets) + 1, "bucket")
        )
        entries_df = (
            bucketed_df.groupBy("bucket", "key", "text", "digest")
            .agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
            .withColumn(
                "chain",
                row_number().over(Window.partitionBy("bucket", "key").orderBy("text"))
                - 1,
            )
            .withColumn("text_sha256", coalesce("digest", sha2("text", 256)))
        )
        entries_df.drop("digest").write.parquet(f"{folder}/buckets")
        # Write the directory last so that its presence marks the index as complete.
        metadata = {
            "depth": lit(directory.depth),
            "buckets": bigint_array_literal(directory.buckets),
        }
        metadata |= {"key_bits": lit(key_bits), "bucket_bytes": lit(bucket_bytes)}
        spark.range(0, 1, 1, 1).withColumns(metadata).drop("id").write.parquet(
            f"{folder}/directory"
        )
        return cls(
            directory, key_bits, spark.read.parquet(f"{folder}/buckets"), shared_keys
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an existing index from ``folder``."""
        depth, buckets, key_bits, bucket_bytes = spark.read.parquet(
            f"{folder}/directory"
        ).first()
        shared_keys = DuplicateKeys.of(
            spark.read.parquet(f"{folder}/shared_keys"), bucket_bytes
        )
        return cls(
            BucketDirectory(depth, buckets),
            key_bits,
            spark.read.parquet(f"{folder}/buckets"),
            shared_keys,
        )

    def resolve(self, docs_df: DataFrame) -> DataFrame:
        """Return the entry for each row of the indexed ``docs_df``. Rows with a shared key are matched on full text."""
        entry_cols = ["keep_id", "group_size", "text_sha256", "bucket", "key"]
        chains_df = self.shared_keys.in_every_lane(
            self.entries.filter("text IS NOT NULL")
        ).hint("shuffle_hash")
        matched_df = self.shared_keys.rows_of(
            _with_hash_key(docs_df, self.key_bits)
        ).join(chains_df, ["key", "lane", "text"])
        unique_df = self.entries.filter("text IS NULL").withColumn(
            "doc_id", col("keep_id")
        )
        return unique_df.select("doc_id", *entry_cols).union(
            matched_df.select("doc_id", *entry_cols)
        )


def find_exact_duplicates(
    docs_df: DataFrame, folder: str | None = None, **index_options: int
) -> DataFrame:
    """Group rows with byte-identical text and mark the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept``,
    ``text_sha256`` and the hash key as ``text_hash``. The index is written to ``folder``, or scratch space by default.

    Null and empty texts form one group. Repeated rows each count towards the group size and get the same verdict.
    A row with a null id is kept only if every id in its group is null.
    Long texts are compared in full, other columns are ignored, and empty input produces empty output.
    """
    index = HashIndex.build(
        docs_df, folder or create_scratch_folder(docs_df.sparkSession), **index_options
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    resolved_df = index.resolve(docs_df).withColumnRenamed("key", "text_hash")
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by text, following :func:`find_exact_duplicates` and :func:`filter_by_verdict`."""
    return filter_by_verdict(docs_df, find_exact_duplicates(docs_df), col("kept"))


def _with_hash_key(docs_df: DataFrame, key_bits: int) -> DataFrame:
    return select_texts(docs_df).withColumn(
        "key", shiftleft(xxhash64("text"), 64 - key_bits)
    )


def _key_prefix(key: Column, depth: int) -> Column:
    return shiftrightunsigned(shiftrightunsigned(key, 1), 63 - depth).cast("int")
