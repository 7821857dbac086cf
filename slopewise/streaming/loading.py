"""Streaming ingestion of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.sinks import KeyedTable, LoadedTables, OutputFolder
from slopewise.sources.records import parse_lines
from slopewise.streaming.feed import Feed


def load_lines(lines_df: DataFrame, tables: LoadedTables, folder: OutputFolder) -> Feed:
    """Parse each ``raw_line`` into the examples or quarantine table, and maintain counts per ``file_name``.

    The result is the ``file_counts`` table, with ``n_accepted`` and ``n_rejected``. Each micro-batch
    upserts counts only for the files it contains.
    """
    counts = KeyedTable(
        folder,
        "file_counts",
        "file_name string, n_accepted bigint, n_rejected bigint",
        "file_name",
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counting from the stored rows reads two small columns instead of parsing the lines again.
        new_counts = tables.load(parse_lines(batch_df), batch_id).selectExpr(
            "file_name",
            "bigint(status = 'ok') AS n_accepted",
            "bigint(status != 'ok') AS n_rejected",
        )
        previous_counts = counts.rows_for(
            new_counts.select("file_name").distinct(), before=batch_id
        )
        by_file = new_counts.unionByName(previous_counts).groupBy("file_name")
        counts.upsert(
            by_file.agg(
                *(F.sum(name).alias(name) for name in ("n_accepted", "n_rejected"))
            ),
            batch_id,
        )

    return Feed(lines_df, folder, load_batch, counts.read)
