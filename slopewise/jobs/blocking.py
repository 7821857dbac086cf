"""Jobs that split tables into blocks and resample them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs.inputs import VALID_PAIRS_SQL, pair_examples, point_examples
from slopewise.operators import blocks, sampling
from slopewise.sources import read_table

POINT_COLUMNS = ("point_id", "x1", "x2", "y")


def select_block(spark: SparkSession, data_dir: str, block_id: int = 3) -> DataFrame:
    """Return the flat points in one of the ten training blocks, including invalid rows."""
    points = read_table(spark, data_dir, "flat_points").select(*POINT_COLUMNS)
    return blocks.select_block(points, "point_id", block_id)


def rebalance(spark: SparkSession, data_dir: str, n_partitions: int = 10) -> DataFrame:
    """Repartition the flat points evenly, regardless of key skew, and tag each row with its partition id."""
    return blocks.rebalance(
        read_table(spark, data_dir, "flat_points").select(*POINT_COLUMNS), n_partitions
    )


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw record two deterministic block ids, one by record id and one by file name."""
    records = read_table(spark, data_dir, "raw_records").select(
        "record_id", "file_name"
    )
    return blocks.assign_blocks(
        blocks.assign_blocks(records, "record_id"), "file_name", column="file_block_id"
    )


def pack_blocks(spark: SparkSession, data_dir: str, span: int = 100) -> DataFrame:
    """Pack the valid pairs into one row per ``span`` consecutive ids, in training order."""
    return blocks.pack_blocks(pair_examples(spark, data_dir).in_key_ranges(span))


def block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and valid flat points, per block and overall, to get the mean gradient denominators."""
    return blocks.block_counts(point_examples(spark, data_dir).screening, "point_id")


def resample_rows(
    spark: SparkSession, data_dir: str, draws_per_row: float = 30.0, seed: int = 42
) -> DataFrame:
    """Sample the labelled pairs with replacement and return the draw count for each."""
    pairs = read_table(spark, data_dir, "labelled_pairs").select("pair_id")
    return sampling.resample_rows(pairs, "pair_id", draws_per_row, seed)


def resample_blocks(
    spark: SparkSession, data_dir: str, draws_per_block: float = 30.0, seed: int = 42
) -> DataFrame:
    """Sample whole blocks of labelled pairs with replacement, so that a block's rows are drawn together."""
    pairs = read_table(spark, data_dir, "labelled_pairs").select("pair_id")
    return sampling.resample_blocks(pairs, "pair_id", draws_per_block, seed)


SELECTED_BLOCK_SQL = (
    "SELECT point_id, x1, x2, y FROM flat_points WHERE (point_id % 10 + 10) % 10 = 3"
)

PACKED_BLOCKS_SQL = f"""
SELECT pair_id // 100 - (pair_id % 100 < 0)::INT AS block_id,
       count(*) AS n_rows,
       list(struct_pack(pair_id, features, label) ORDER BY pair_id) AS examples
FROM {VALID_PAIRS_SQL}
GROUP BY 1"""

BLOCK_COUNTS_SQL = """
WITH counted AS (
    SELECT b::INT AS block_id,
           count(point_id) AS n_rows,
           count(*) FILTER (isfinite(x1) AND isfinite(x2) AND isfinite(y)) AS n_usable
    FROM range(10) AS blocks(b) LEFT JOIN flat_points ON b = (point_id % 10 + 10) % 10
    GROUP BY b)
SELECT * FROM counted
UNION ALL
SELECT -1, sum(n_rows)::BIGINT, sum(n_usable)::BIGINT FROM counted"""
