"""Split a table into training blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from slopewise.functions.expressions import MAX_UNROLLED_WIDTH
from slopewise.model import WHOLE_TABLE_BLOCK_ID
from slopewise.sources.examples import (
    DEFAULT_BLOCKS,
    Examples,
    Screening,
    compute_block_id,
    column_names,
)

PACK_VALUES = 1 << 20
"""Target values per packing task, once each core has two tasks. A task holds several copies of them in memory."""

CROWDED_ROWS = 10_000
"""Row count above which a block is considered oversized and may contain many duplicates."""

MOST_CROWDED = 1000
"""Maximum number of oversized blocks packed separately. Any beyond this limit holds under 0.1% of the rows."""


def rebalance(table: DataFrame, n_partitions: int = DEFAULT_BLOCKS) -> DataFrame:
    """Repartition the rows round-robin, regardless of key, and add a ``partition_id`` column.

    The id depends on the table's physical layout; use ``assign_blocks`` for a layout-independent id.
    """
    return table.repartition(n_partitions).withColumn(
        "partition_id", spark_partition_id()
    )


def assign_blocks(
    table: DataFrame,
    key: str | Sequence[str],
    n_blocks: int = DEFAULT_BLOCKS,
    column: str = "block_id",
) -> DataFrame:
    """Add a block id column, from 0 to ``n_blocks - 1``, that depends only on each row's key."""
    return table.withColumn(
        column, compute_block_id(table, column_names(key), n_blocks)
    )


def select_block(
    table: DataFrame,
    key: str | Sequence[str],
    block_id: int,
    n_blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Return the rows that ``assign_blocks`` assigns to ``block_id``."""
    if not 0 <= block_id < n_blocks:
        raise ValueError(f"block_id must be from 0 to {n_blocks - 1}, not {block_id}")
    return table.where(compute_block_id(table, column_names(key), n_blocks) == block_id)


def all_block_ids(spark: SparkSession, n_blocks: int) -> DataFrame:
    """Return one row per ``block_id``. Union this with an aggregation's input to include empty blocks."""
    return spark.range(n_blocks, numPartitions=1).selectExpr("int(id) AS block_id")


def block_counts(
    screening: Screening, key: str | Sequence[str], n_blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Return ``n_rows`` and ``n_usable`` per block, including empty blocks, with the grand total as block -1."""
    table = screening.table
    flagged_df = table.select(
        compute_block_id(table, column_names(key), n_blocks).alias("block_id"),
        coalesce(screening.is_usable, lit(False)).alias("usable"),
    )
    return (
        flagged_df.unionByName(
            all_block_ids(table.sparkSession, n_blocks), allowMissingColumns=True
        )
        .rollup("block_id")
        .agg(count("usable").alias("n_rows"), count_if("usable").alias("n_usable"))
        .fillna(WHOLE_TABLE_BLOCK_ID, "block_id")
    )


def pack_blocks(examples: Examples) -> DataFrame:
    """Return one row per block with ``n_rows`` and its ``examples`` (key, features, label) in training order.

    A block must fit in one row, so use blocks from ``in_key_ranges``. The input is scanned once to size
    the blocks, then shuffled once by block. Duplicates are collapsed to a count and expanded only
    at the end; in oversized blocks they are pre-aggregated before the shuffle.
    """
    if not examples.key:
        raise ValueError("packing examples in training order needs a key")
    n_rows, oversized_ids = _find_oversized_blocks(examples.rows)
    is_oversized = col("block_id").isin(oversized_ids).eqNullSafe(True)
    n_cores = examples.spark.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_rows * (examples.width + 1) / PACK_VALUES), 2 * n_cores)
    regular_df = examples.rows.where(~is_oversized).repartition(n_tasks, "block_id")
    # An array forces sort-based aggregation, which uses less memory than hashing when duplicates are rare.
    features = "first(features)"
    packed_df = _pack_rows(regular_df, examples.key, features)
    if not oversized_ids:
        return packed_df
    if examples.width <= MAX_UNROLLED_WIDTH:
        # Scalars allow hash aggregation, which buffers any number of duplicates as a single row.
        features = f"array({', '.join(f'first(get(features, {j}))' for j in range(examples.width))})"
    return packed_df.unionByName(
        _pack_rows(examples.rows.where(is_oversized), examples.key, features)
    )


def _find_oversized_blocks(rows: DataFrame) -> tuple[int, list[int]]:
    """Return the total row count and the ids of the largest blocks with more than ``CROWDED_ROWS`` rows."""
    # The rollup's grand total has a null block id and the largest count.
    counts_df = (
        rows.rollup("block_id")
        .count()
        .where(f"block_id IS NULL OR count > {CROWDED_ROWS}")
    )
    largest = counts_df.orderBy(desc("count")).take(MOST_CROWDED + 1)
    n_rows = largest[0]["count"] if largest else 0
    return n_rows, [block_id for block_id, _ in largest if block_id is not None]


def _pack_rows(rows: DataFrame, key_columns: Sequence[str], features: str) -> DataFrame:
    """Pack ``rows`` into one row per block. ``features`` is the SQL aggregate that selects each key's features."""
    key_sql = ", ".join(f"`{name}`" for name in key_columns)
    example_sql = f"struct({key_sql}, {features} AS features, first(label) AS label)"
    # Put the key first so that sorting avoids slow comparisons of the nested example struct.
    entries_df = rows.groupBy("block_id", *key_columns).agg(
        expr(
            f"struct({key_sql}, {example_sql} AS example, count(*) AS copies) AS entry"
        )
    )
    return entries_df.groupBy("block_id").agg(
        expr("sum(entry.copies) AS n_rows"),
        expr(
            "flatten(transform(sort_array(collect_list(entry)), e -> array_repeat(e.example, int(e.copies))))"
        ).alias("examples"),
    )
