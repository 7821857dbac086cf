"""Shared operator helpers for materializing DataFrames and streaming rows through Python."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.sinks.folders import checkpoint

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROWS_PER_BATCH = 256
"""Maximum number of rows held as Python objects at a time, for input and for output."""

_planning_lock = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its shuffle files immediately.

    The result survives executor loss. Joining two materialized tables also reshuffles both sides,
    which adaptive query execution requires in order to split a skewed key across tasks.
    """
    conf = df.sparkSession.conf
    with _planning_lock:
        # Spark reads this setting when a DataFrame is created, so no other query is affected.
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF, None)
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value or "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            if previous_value is None:
                conf.unset(SHUFFLE_CLEANUP_CONF)
    return checkpoint(df_with_cleanup)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    as_numpy: Sequence[str] = (),
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, using Arrow batches for input and output.

    Columns in ``as_numpy`` are passed as NumPy arrays instead of lists, and must be numeric arrays without nulls.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def convert_column(name: str, column: pa.Array) -> list:
        if name not in as_numpy:
            return column.to_pylist()
        # Copy each array, because a view would keep the whole batch in memory.
        return [array.copy() for array in column.to_numpy(zero_copy_only=False)]

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                yield from zip(
                    *map(
                        convert_column,
                        batch.schema.names,
                        batch.slice(start, ROWS_PER_BATCH).columns,
                    )
                )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(transform(iter_rows(batches)), ROWS_PER_BATCH):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema, strict=True)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)
