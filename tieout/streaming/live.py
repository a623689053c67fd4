"""A ``foreachBatch`` writer that maintains a versioned table from a stream."""

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.rules import Rules
from tieout.session import SHUFFLE_PARTITIONS, settings_applied
from tieout.sources import filesystem
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import scratch_scope


class StreamingTable:
    """Passes each micro-batch of a stream to ``apply_batch`` with a unique batch ID.

    After a failure, Spark retries the incomplete batch with the same ID. ``apply_batch`` passes the ID
    to each table it writes, so committed writes are skipped and only the remaining ones run.

    A job's stored data depends on its ``rules``, so they are saved next to the checkpoint and a restart with
    different rules is rejected. Only the as-of date may change: ``on_start`` refreshes the table for the new
    date, even if no new data has arrived.
    """

    def __init__(
        self,
        stream: DataFrame,
        table: VersionedTable,
        apply_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        rules: Rules | None = None,
        on_start: Callable[[], None] = lambda: None,
    ):
        self.table = table
        self._apply_batch = apply_batch
        self._rules = rules
        self._on_start = on_start
        self._writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{table.path}/_checkpoint")
            .foreachBatch(self._process)
        )

    def start(
        self, interval: str = "1 minute", shuffle_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger and return it. It runs until stopped.

        ``shuffle_partitions`` overrides the session setting for this stream. The value in effect on the first
        start sets the number of state store partitions, which is fixed for the life of the checkpoint.
        """
        return self._launch(
            self._writer.trigger(processingTime=interval), shuffle_partitions
        )

    def catch_up(self, shuffle_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._launch(
            self._writer.trigger(availableNow=True), shuffle_partitions
        ).awaitTermination()

    def _launch(
        self, writer: DataStreamWriter, shuffle_partitions: int | None
    ) -> StreamingQuery:
        if self._rules:
            self._insist_on_saved_rules()
        with scratch_scope():
            self._on_start()
        # A query copies the session config at startup, so a temporary override is enough.
        with settings_applied(
            self.table.spark,
            {SHUFFLE_PARTITIONS: shuffle_partitions} if shuffle_partitions else {},
        ):
            return writer.start()

    def _insist_on_saved_rules(self) -> None:
        spark = self.table.spark
        path = f"{self.table.path}/_rules.json"
        fixed_rules = {
            name: value
            for name, value in asdict(self._rules).items()
            if name != "as_of"
        }
        rules_json = json.dumps(
            fixed_rules,
            default=lambda obj: sorted(obj) if isinstance(obj, frozenset) else str(obj),
        )
        if not filesystem.exists(spark, path):
            filesystem.create_file_atomically(spark, path, rules_json)
        saved_rules = json.loads(filesystem.read_text(spark, path))
        if changed := [
            name
            for name, value in json.loads(rules_json).items()
            if saved_rules.get(name, value) != value
        ]:
            raise ValueError(
                f"{self.table.path} was started with another {', '.join(changed)}; use a new folder"
            )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self._apply_batch(batch_df, f"stream-{batch_id}")
