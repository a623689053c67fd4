"""Streaming ingestion and deduplication of the statement feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tieout.functions.dates import posting_day
from tieout.sources.schemas import (
    AMOUNT_TYPE,
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP_NTZ,
    TableSchema,
    partition_by_days,
    columns,
)
from tieout.sources.versioned import VersionedTable
from tieout.streaming.live import StreamingTable

DEDUPLICATED_LINES = TableSchema(
    "statement_lines",
    columns(
        day=DATE,
        account_id=BIGINT,
        posted_at=TIMESTAMP_NTZ,
        line_type=STRING,
        amount=AMOUNT_TYPE,
        deliveries=BIGINT,
        first_loaded_at=TIMESTAMP_NTZ,
    ),
    keys=("day", "account_id", "posted_at", "line_type", "amount"),
    partition=partition_by_days("day"),
)


def live_statement_lines(lines: DataFrame, *, folder: str) -> StreamingTable:
    """Maintain deduplicated statement lines, each with its delivery count and first load time.

    Stateful deduplication would duplicate the whole table in the state store. Instead, each batch is merged
    into the table, and only the partitions for its posting days are read and rewritten.
    """
    table = VersionedTable.inside(lines.sparkSession, folder, DEDUPLICATED_LINES)

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        affected_days = table.partitions_of(batch_df)
        merged = (
            table.read(affected_days)
            .unionByName(batch_df)
            .groupBy(*DEDUPLICATED_LINES.keys)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.min("first_loaded_at").alias("first_loaded_at"),
            )
        )
        table.replace(merged, batch_id, affected_days)

    stream = lines.withColumnRenamed("loaded_at", "first_loaded_at")
    return StreamingTable(
        stream.withColumns({"day": posting_day(), "deliveries": lit(1)}),
        table,
        apply_batch,
    )
