"""Input tables for the built-in jobs. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

FILE_POSITION = "_file_position"

SCHEMAS = {
    "flat_points": (
        "point_id bigint, source_id bigint, observed_at timestamp, loaded_at timestamp, "
        "x1 double, x2 double, y double"
    ),
    "labelled_pairs": "pair_id bigint, source_id bigint, features array<double>, label double",
    "wide_pairs": "wide_id bigint, features array<double>, label double",
    "raw_records": "record_id bigint, file_name string, raw_line string",
    "vector_operands": "operand_id bigint, left_vec array<double>, right_vec array<double>, factor double",
    "source_models": (
        "model_id bigint, source_id bigint, saved_at timestamp, weights array<double>, velocity array<double>"
    ),
    "start_states": "state_id bigint, weights array<double>, velocity array<double>",
    "run_settings": "run_id bigint, optimizer string, learning_rate double, beta double, epochs int",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_extendedprice double, l_discount double",
    "orders": "o_orderkey bigint, o_custkey bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add each row's index in its Parquet file, so sorts and joins can spread adjacent duplicates across tasks."""
    return df.withColumn(FILE_POSITION, expr("_metadata.row_index"))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
    """
    # The file source needs a directory or a glob; a single-alternative glob also matches a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
