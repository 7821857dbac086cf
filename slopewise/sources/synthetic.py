"""Synthetic training data with a known solution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def linear_table(
    spark: SparkSession, n_rows: int = 1000, offset: float = 5
) -> DataFrame:
    """Generate rows ``i = 1..n_rows`` with ``x1 = i``, ``x2 = i + offset`` and ``y = 5i + 2``.

    The weights ``(5 - 2/offset, 2/offset)`` fit the data exactly.
    """
    i = col("id").cast("double")
    return spark.range(1, n_rows + 1).select(
        col("id").alias("i"),
        i.alias("x1"),
        (i + offset).alias("x2"),
        (5 * i + 2).alias("y"),
    )
