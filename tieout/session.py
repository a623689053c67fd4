"""Spark session setup and utilities. These settings affect performance only, never results."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A collection account can cause heavy skew, so split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregated rows are exploded after the shuffle, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use a shuffled hash join to avoid sorting when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Skip the sort when writing a table with only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state is never evicted, because there is no limit on how far entries can be backdated.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and reruns generate identical code. These two settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's driver-side location to ``PYTHONPATH`` for workers that do not have it installed."""
    environment = spark.sparkContext.environment
    search_path = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, search_path))
    )


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Submit an action's Spark jobs for all items concurrently, so that large tables do not block small ones."""
    with ThreadPoolExecutor(len(items)) as pool:
        # Every thread gets its own copy of the caller's job group and context.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
