"""A streaming query that writes to tables in an output folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from slopewise.sinks import OutputFolder


@dataclass(frozen=True, eq=False)
class Feed:
    """A ``foreachBatch`` query: ``on_batch`` writes each micro-batch to ``folder``; ``result`` reads the output."""

    stream: DataFrame
    folder: OutputFolder
    on_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    @property
    def writer(self) -> DataStreamWriter:
        """The stream writer, checkpointed in the output folder. The caller sets a trigger and starts it."""
        stream_writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder.path}/checkpoint"
        )
        return stream_writer.foreachBatch(self.on_batch)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
