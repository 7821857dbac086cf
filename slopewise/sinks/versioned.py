"""Versioned Parquet tables with atomic overwrites and upserts that need no table format on the cluster."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from slopewise import files
from slopewise.frames import create_local_df

COMMIT_MARKER = "_COMMITTED"
FOLDER_NAME = re.compile(r"_version=(?P<version>\d+)(\.(?P<attempt>\d+))?-\w+$")

KEPT_SNAPSHOTS = 5
"""Number of its own snapshots that a long-lived writer retains for in-flight readers."""


class VersionedTable:
    """A table stored as numbered Parquet directories, each visible only once it has a commit marker.

    Files are never overwritten, so a failed write leaves the table unchanged. Streams pass their
    batch id as ``version`` to make writes idempotent: a replayed batch supersedes its earlier
    attempt. Only one writer at a time is supported. Versions written with ``append`` are increments
    that ``read_appended`` combines; otherwise each version is a full snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._schema = schema
        self._own: list[tuple[int, files.UniqueDirectory]] = []

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists (below ``before``, if given)."""
        return bool(self._versions(before))

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest version number (below ``before``, if given)."""
        return max(self._versions(before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given). The result is empty if there is none."""
        return self._load(list(self._versions(before).values())[-1:])

    def read_appended(
        self, before: int | None = None, after: int | None = None
    ) -> DataFrame:
        """Read the union of all versions, optionally only those below ``before`` and above ``after``."""
        versions = self._versions(before).items()
        return self._load(
            [folder for version, folder in versions if after is None or version > after]
        )

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit ``rows`` as an increment, to be read with ``read_appended``."""
        self._commit(rows, version, partition_by)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit ``rows`` as a full snapshot that replaces the table's contents."""
        self._commit(rows, version, partition_by)
        if len(self._own) > KEPT_SNAPSHOTS:
            self._own.pop(0)[1].remove()

    def discard_own(self, before: int) -> None:
        """Delete the versions below ``before`` that this instance wrote."""
        while self._own and self._own[0][0] < before:
            self._own.pop(0)[1].remove()

    def replace_where(
        self, condition: Column, rows: DataFrame, version: int | None = None
    ) -> None:
        """Replace the rows matching ``condition`` with ``rows``. The table must be small enough for one file."""
        if self.exists(version):
            rows = (
                self.read(version).where(~condition.eqNullSafe(True)).unionByName(rows)
            )
        self.replace(rows.coalesce(1), version)

    def upsert(self, changes: DataFrame, key: str, version: int | None = None) -> None:
        """Upsert ``changes`` by ``key``: replace matching rows and insert the rest."""
        if self.exists(version):
            union_df = changes.selectExpr("*", "0 AS _age").unionByName(
                self.read(version).selectExpr("*", "1 AS _age")
            )
            row_number_expr = (
                f"row_number() OVER (PARTITION BY `{key}` ORDER BY _age) AS _place"
            )
            changes = (
                union_df.selectExpr("*", row_number_expr)
                .where("_place = 1")
                .drop("_age", "_place")
            )
        self.replace(changes, version)

    def _commit(
        self, rows: DataFrame, version: int | None, partition_by: Sequence[str]
    ) -> None:
        versions = self._versions()
        if version is None:
            version = max(versions, default=-1) + 1
        attempt = (
            int(FOLDER_NAME.search(versions[version])["attempt"] or 0) + 1
            if version in versions
            else 0
        )
        folder = files.UniqueDirectory(
            self.spark, f"{self.path}/_version={version:010d}.{attempt:06d}"
        )
        rows.write.parquet(folder.path, partitionBy=list(partition_by) or None)
        files.touch(self.spark, f"{folder.path}/{COMMIT_MARKER}")
        self._schema = self._schema or rows.schema
        self._own.append((version, folder))

    def _versions(self, before: int | None = None) -> dict[int, str]:
        """Map each version, in ascending order, to the path of its last committed attempt."""
        folders = {}
        for marker in files.glob_paths(
            self.spark, f"{files.escape_glob(self.path)}/_version=*/{COMMIT_MARKER}"
        ):
            name = marker.split("/")[-2]
            version = int(FOLDER_NAME.search(name)["version"])
            if before is None or version < before:
                folders[version] = f"{self.path}/{name}"
        return folders

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            if self._schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_local_df(self.spark, [], self._schema)
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        patterns = [files.escape_glob(folder) for folder in folders]
        if len(patterns) == 1:
            return reader.parquet(*patterns)
        return reader.option("basePath", self.path).parquet(*patterns).drop("_version")
