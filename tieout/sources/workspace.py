"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.session import run_concurrently, settings_applied
from tieout.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint root, deleted when the application or :func:`scratch_scope` exits."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    if scope := _scratch_scope_stack.get():
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope_stack.reset, _scratch_scope_stack.set(scope))
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files as each query finishes instead of waiting for garbage collection."""
    return settings_applied(spark, {_SHUFFLE_CLEANUP_SETTING: True})


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)
