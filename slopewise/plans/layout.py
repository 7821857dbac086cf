"""Helpers for partition sizing, salting and range partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from slopewise.sources.examples import Examples
from slopewise.sources.tables import FILE_POSITION

SORT_VALUES = 1 << 23
"""Target number of values per task once all cores are in use."""

REGION_ROWS = 256
"""Number of consecutive rows in a file that share an origin salt."""


def get_max_partitions(spark: SparkSession) -> int:
    """Return the session's maximum shuffle partition count or its default parallelism, whichever is larger."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(initial_partitions or 0),
        int(shuffle_partitions),
        spark.sparkContext.defaultParallelism,
    )


def sort_tasks(examples: Examples) -> int:
    """Return the task count for ``examples``: at least one per core, scaling with input size without a cap."""
    required_tasks = math.ceil(
        examples.screening.n_input * (examples.width + 1) / SORT_VALUES
    )
    return max(required_tasks, examples.spark.sparkContext.defaultParallelism)


def with_origin_salt(rows: DataFrame) -> DataFrame:
    """Add ``_origin``, a salt that varies across heavily duplicated rows but is stable across task retries.

    The salt is derived from the row's partition ID and, if available, its region of the source file.
    """
    region_expr = (
        f"{FILE_POSITION} div {REGION_ROWS}" if FILE_POSITION in rows.columns else "0"
    )
    return rows.selectExpr("*", f"spark_partition_id() + {region_expr} AS _origin")


def range_partition_and_sort(
    rows: DataFrame, order: Sequence[str], n_partitions: int
) -> DataFrame:
    """Sort ``rows`` in ascending order, nulls last, into at most ``n_partitions`` of roughly equal row count.

    The origin salt breaks ties, so even heavily duplicated rows are spread across partitions. The
    partition count is explicit because adaptive query execution (AQE) uses compressed size and would
    coalesce the duplicates back together.
    """
    sort_cols = [asc_nulls_last(name) for name in order]
    return (
        with_origin_salt(rows)
        .repartitionByRange(n_partitions, *sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )
