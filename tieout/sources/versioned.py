"""Versioned Parquet tables that overwrite partitions atomically and never delete files."""

import json
import uuid
from collections.abc import Collection
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.sources import filesystem
from tieout.sources.catalog import set_table_location
from tieout.sources.schemas import TableSchema
from tieout.sources.workspace import materialize


class VersionedTable:
    """A copy-on-write table that supports a single writer and concurrent readers.

    Each write saves the changed partitions to a new folder, as plain Parquet with the declared schema, and then
    commits a manifest of the active folders. A write may pass a ``batch`` ID: already committed batches are
    skipped, which makes retries idempotent. If ``database`` is set, an unpartitioned table is also registered
    there under its name, for readers that do not use this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        database: str | None = None,
    ):
        if database and schema.partition:
            raise ValueError(
                f"{schema.name} is partitioned, so no single folder can be published for it"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.database = database
        self._version = -1
        self._latest = {
            "folders": {},
            "batch": "",
            "note": "",
            "partition": schema.partition_sql(spark),
        }

    @classmethod
    def inside(
        cls,
        spark: SparkSession,
        base_path: str,
        schema: TableSchema,
        database: str | None = None,
    ) -> Self:
        """Open the table stored under ``base_path`` in a folder named after the schema."""
        return cls(spark, f"{base_path}/{schema.name}", schema, database)

    def exists(self) -> bool:
        """Return whether any write has been committed. Until then the table reads as empty."""
        return filesystem.exists(self.spark, f"{self.path}/_manifests/0")

    def holds(self, batch: str) -> bool:
        """Return whether the given batch has been committed."""
        return bool(batch) and (
            self._manifest()["batch"] == batch
            or filesystem.exists(self.spark, self._mark(batch))
        )

    def note(self) -> str:
        """Return the most recently committed ``note``."""
        return self._manifest()["note"]

    def folders(self) -> dict[int, str]:
        """Map each partition ID to its active folder. A retention policy may delete all other data folders."""
        return {
            int(partition): f"{self.path}/{name}"
            for partition, name in self._manifest()["folders"].items()
        }

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        partition_expr = self._manifest()["partition"]
        return (
            {row[0] for row in df.selectExpr(partition_expr).distinct().collect()}
            if partition_expr
            else {0}
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        folders = [
            path
            for part, path in self.folders().items()
            if partitions is None or part in partitions
        ]
        return self.spark.read.schema(self.schema.struct).parquet(*folders)

    def append(self, df: DataFrame) -> None:
        """Append rows. Affected partitions are rewritten, so this suits small tables such as a daily history."""
        affected_partitions = self.partitions_of(df)
        self.replace(
            self.read(affected_partitions).union(self._declared(df)),
            partitions=affected_partitions,
        )

    def upsert(self, df: DataFrame, batch: str = "") -> DataFrame:
        """Upsert rows using null-safe key matching, and return the materialized input."""
        if not self.exists():
            self.replace(df, batch)
            return self.read()
        df = materialize(self._declared(df))
        affected_partitions = self.partitions_of(df)
        existing = self.read(affected_partitions)
        unchanged = existing.join(
            df,
            [existing[key].eqNullSafe(df[key]) for key in self.schema.keys],
            "left_anti",
        )
        self.replace(unchanged.union(df), batch, affected_partitions)
        return df

    def replace(
        self,
        df: DataFrame,
        batch: str = "",
        partitions: Collection[int] | None = None,
        note: str = "",
    ) -> None:
        """Atomically overwrite the table, or only the given ``partitions``, which must cover every row of ``df``."""
        if not self.holds(batch):
            previous = self._manifest()
            load_folder = f"load-{uuid.uuid4().hex}"
            df = self._declared(df)
            existing_folders = previous["folders"] if partitions is not None else {}
            folders = {
                part: name
                for part, name in existing_folders.items()
                if int(part) not in partitions
            }
            if previous["partition"]:
                df = df.withColumn("part", expr(previous["partition"])).hint(
                    "rebalance", "part"
                )
                df.write.parquet(f"{self.path}/{load_folder}", partitionBy="part")
                new_folders = filesystem.list_names(
                    self.spark, f"{self.path}/{load_folder}"
                )
                folders |= {
                    name.removeprefix("part="): f"{load_folder}/{name}"
                    for name in new_folders
                }
            else:
                df.write.parquet(f"{self.path}/{load_folder}")
                folders = {"0": load_folder}
            if previous["batch"] and not filesystem.exists(
                self.spark, self._mark(previous["batch"])
            ):
                filesystem.create_file_atomically(
                    self.spark, self._mark(previous["batch"]), ""
                )
            manifest = json.dumps(
                previous
                | {"folders": folders, "batch": batch, "note": note or previous["note"]}
            )
            filesystem.create_file_atomically(
                self.spark, f"{self.path}/_manifests/{self._version + 1}", manifest
            )
        if self.database:
            set_table_location(
                self.spark, self.database, self.schema, self.folders()[0]
            )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.struct.names).to(self.schema.struct)

    def _mark(self, batch: str) -> str:
        return f"{self.path}/_batches/batch-{quote(batch, safe='')}"

    def _manifest(self) -> dict:
        """Return the latest manifest. Versions are consecutive, so exponential search avoids a directory listing."""
        version, step = self._version, 1
        while step:
            found = filesystem.exists(
                self.spark, f"{self.path}/_manifests/{version + step}"
            )
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version != self._version:
            manifest_json = filesystem.read_text(
                self.spark, f"{self.path}/_manifests/{version}"
            )
            self._version, self._latest = version, json.loads(manifest_json)
        return self._latest
