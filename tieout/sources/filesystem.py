"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system configured in Spark."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding hidden ones that Spark ignores; empty if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file, failing if the target already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by :meth:`discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/tieout-{uuid.uuid4().hex}"
        self._filesystem, self._location = _get_filesystem_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
