"""File operations missing from the DataFrame API, using Spark's configured Hadoop file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a pattern."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", str(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in ascending order."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories matching a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def touch(spark: SparkSession, file: str) -> None:
    """Create a new, empty file."""
    file_system, path = _get_fs_and_path(spark, file)
    file_system.create(path, False).close()


class UniqueDirectory:
    """A directory with a unique, UUID-suffixed name. These are the only directories the package deletes."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._path = f"{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        file_system, path = _get_fs_and_path(self._spark, self._path)
        file_system.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
