"""Helpers for converting between DataFrames and small driver-side values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_by_coord(frame: DataFrame, **vectors: str) -> DataFrame:
    """Explode vectors into one row per 1-based ``coord``. Each ``name=column`` adds that vector's element."""
    first_vector_col = next(iter(vectors.values()))
    element_exprs = [
        f"get({column}, _position) AS {name}" for name, column in vectors.items()
    ]
    exploded_df = frame.selectExpr(
        "*", f"posexplode({first_vector_col}) AS (_position, _element)"
    )
    passthrough_cols = [
        f"`{column}`" for column in frame.columns if column not in vectors.values()
    ]
    return exploded_df.selectExpr(
        *passthrough_cols, "_position + 1 AS coord", *element_exprs
    )


def pages(frame: DataFrame, page_size: int) -> Iterator[tuple[Row, ...]]:
    """Iterate over a settings table in pages of ``page_size`` rows, to limit the data sent to each job."""
    return batched(frame.toLocalIterator(), page_size)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
