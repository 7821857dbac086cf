"""Where jobs write: the caller's output folder, or the shared folder in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slopewise.files import UniqueDirectory
from slopewise.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Local sessions fall back to a temporary directory; on a cluster it must be configured explicitly.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="slopewise-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the shared directory and delete it on exit."""
    folder = _new_folder(spark, "scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


class OutputFolder:
    """A job's output tables, stored in ``path`` or, by default, in a new subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path) if path else _new_folder(spark, "output").path
        log.info("output tables are in %s", self.path)

    def table(self, name: str, schema: str | None = None) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, f"{self.path}/{name}", schema)


def _new_folder(spark: SparkSession, purpose: str) -> UniqueDirectory:
    return UniqueDirectory(spark, f"{shared_folder(spark)}/slopewise-{purpose}")
