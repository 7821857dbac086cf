"""A merge-on-read table for streaming upserts, with one row per key. Each batch writes only its changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from slopewise.sinks.folders import OutputFolder

CHANGES_PER_SNAPSHOT = 32
"""Maximum number of change batches before compaction into a new snapshot, which bounds the merge cost of reads."""


class KeyedTable:
    """A table stored under ``name`` as a snapshot plus subsequent ``changes``. Reads return the latest row per key."""

    def __init__(self, folder: OutputFolder, name: str, schema: str, key: str) -> None:
        if folder.table(name).exists():
            raise ValueError(
                f"{folder.path}/{name} is a plain table, whose rows would be ignored; use a new folder"
            )
        self._snapshots, self._changes = (
            folder.table(f"{name}/{subdir}", f"{schema}, _batch bigint")
            for subdir in ("snapshots", "changes")
        )
        self._key = key

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Put each row in the place of the one with its key, or add it. A replayed batch replaces its first attempt."""
        snapshot_id = self._snapshots.latest(before=batch_id)
        batch_df = rows.withColumn("_batch", expr(f"{batch_id}L"))
        if snapshot_id is None:
            self._snapshots.replace(batch_df, batch_id)
        elif batch_id - snapshot_id <= CHANGES_PER_SNAPSHOT:
            self._changes.append(batch_df, batch_id)
        else:
            self._snapshots.replace(
                self._newest(self._stored(batch_id).unionByName(batch_df)), batch_id
            )
            self._changes.discard_own(before=snapshot_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._stored(None)).drop("_batch")

    def rows_for(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return each given key's latest row prior to batch ``before``, filtering out other keys before merging."""
        key = col(self._key)
        matched_df = self._stored(before).join(
            keys_df.select(key.alias("_wanted")), key.eqNullSafe(col("_wanted")), "semi"
        )
        return self._newest(matched_df).drop("_batch")

    def _stored(self, before: int | None) -> DataFrame:
        changes_df = self._changes.read_appended(
            before, after=self._snapshots.latest(before)
        )
        return self._snapshots.read(before).unionByName(changes_df)

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(self._key).orderBy(desc("_batch"))
        )
        return rows.withColumn("_age", row_number).where("_age = 1").drop("_age")
