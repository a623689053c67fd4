"""Replay historical data through a streaming job, to backfill its table or test it before deployment."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.rules import Rules
from tieout.session import SHUFFLE_PARTITIONS, run_concurrently
from tieout.sources.books import Books, get_parquet_sources
from tieout.sources.schemas import ARRIVAL_COLUMNS, TableSchema
from tieout.streaming.catalog import STREAMING_JOBS, open_streaming_table


def arrived_between(
    schema: TableSchema, start: date | None, end: date | None
) -> Column:
    """Return a filter for rows ingested in ``[start, end)``. Null timestamps are treated as the earliest."""
    arrival_date = col(ARRIVAL_COLUMNS[schema.name]).cast("date")
    is_before_end = lit(True) if end is None else arrival_date < end
    return (
        arrival_date.isNull() | is_before_end
        if start is None
        else (arrival_date >= start) & is_before_end
    )


def replay(
    spark: SparkSession,
    books: Books,
    job_name: str,
    split_dates: Sequence[date],
    folder: str,
    rules: Rules,
) -> DataFrame:
    """Replay the job's feeds through a staging area in ``folder``, which must be empty, and return the final table.

    Rows are staged in arrival order, with a new batch starting on each of the ``split_dates``. The job
    restarts from its checkpoint for every batch, as it would under a scheduler.
    """
    feeds = STREAMING_JOBS[job_name].feeds
    staging_sources = get_parquet_sources(f"{folder}/inbox")

    def stage_batch(start: date | None, end: date | None, feed: TableSchema) -> None:
        staging_sources[feed.name].append(
            books.table(feed).filter(arrived_between(feed, start, end))
        )

    # Each state store partition adds a commit per batch, so use one per core unless the session sets a count.
    shuffle_partitions = int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )
    streaming_table = None
    for start, end in pairwise([None, *sorted(split_dates), None]):
        run_concurrently(spark, partial(stage_batch, start, end), feeds)
        if streaming_table is None:
            streams = [
                staging_sources[feed.name].read_stream(spark, feed) for feed in feeds
            ]
            streaming_table = open_streaming_table(
                job_name, streams, books, folder, rules
            )
        streaming_table.catch_up(shuffle_partitions)
    return streaming_table.table.read()
