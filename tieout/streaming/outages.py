"""Streaming detection of job outages from the shared run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tieout.operators.run_log import job_outages
from tieout.operators.skew import join_summary
from tieout.sources.schemas import (
    BIGINT,
    RUN_LOG,
    STRING,
    TIMESTAMP_NTZ,
    TableSchema,
    partition_by_hash,
    partition_by_days,
    columns,
)
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import materialize
from tieout.streaming.live import StreamingTable

JOB_ATTEMPTS = TableSchema(
    "job_attempts", RUN_LOG.struct, partition=partition_by_days("logged_at", 7)
)
JOB_OUTAGES = TableSchema(
    "job_outages",
    columns(
        job_name=STRING,
        started_at=TIMESTAMP_NTZ,
        failures=BIGINT,
        recovered_at=TIMESTAMP_NTZ,
    ),
    partition=partition_by_hash("job_name"),
)


def live_job_outages(log: DataFrame, *, folder: str) -> StreamingTable:
    """Maintain each job's outages (runs of consecutive failures). A late-arriving success can split one in two.

    Outages that ended before a job's earliest new attempt cannot change, so each batch recomputes only
    the later ones and skips the earlier weekly partitions of attempts.
    """
    attempts_table = VersionedTable.inside(log.sparkSession, folder, JOB_ATTEMPTS)
    table = VersionedTable.inside(log.sparkSession, folder, JOB_OUTAGES)

    def get_earliest_per_job(df: DataFrame) -> DataFrame:
        return df.groupBy("job_name").agg(F.min("logged_at").alias("since"))

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        weeks = attempts_table.partitions_of(batch_df)
        buckets = table.partitions_of(batch_df)
        if not weeks:
            return
        attempts_table.replace(
            attempts_table.read(weeks).unionByName(batch_df).distinct(), batch_id, weeks
        )

        existing = join_summary(
            table.read(buckets), get_earliest_per_job(batch_df), ["job_name"], "left"
        )
        is_unaffected = expr("since IS NULL OR (recovered_at < since) IS TRUE")
        affected_starts = existing.filter(~is_unaffected).selectExpr(
            "job_name", "started_at AS logged_at"
        )
        cutoffs = materialize(
            get_earliest_per_job(
                affected_starts.union(batch_df.select("job_name", "logged_at"))
            )
        )
        first_week = min(
            attempts_table.partitions_of(
                cutoffs.withColumnRenamed("since", "logged_at")
            )
        )
        recent = attempts_table.read(
            {week for week in attempts_table.folders() if week >= first_week}
        )
        recomputed = job_outages(
            join_summary(recent, cutoffs, ["job_name"])
            .filter("logged_at >= since")
            .drop("since")
        )
        table.replace(
            existing.filter(is_unaffected).drop("since").unionByName(recomputed),
            batch_id,
            buckets,
        )

    return StreamingTable(log, table, apply_batch)
