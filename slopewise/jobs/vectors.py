"""Jobs that apply vector arithmetic to every row of ``vector_operands``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from slopewise.functions import vectors
from slopewise.sources import read_table


def vec_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each row's left vector by its factor."""
    operands_df = read_table(spark, data_dir, "vector_operands")
    return operands_df.select(
        "operand_id", vectors.vec_scale("left_vec", "factor").alias("result")
    )


def vec_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of each row's two vectors, and flag length mismatches."""
    return _apply_binary_op(spark, data_dir, vectors.vec_dot, "dot")


def vec_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each row's two vectors, and flag length mismatches."""
    return _apply_binary_op(spark, data_dir, vectors.vec_add, "result")


def vec_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each row's right vector from its left one, and flag length mismatches."""
    return _apply_binary_op(spark, data_dir, vectors.vec_sub, "result")


def vec_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each row's left vector to approximately unit length, handling zero and near-zero vectors safely."""
    operands_df = read_table(spark, data_dir, "vector_operands")
    normalized_df = operands_df.select(
        "operand_id", vectors.vec_normalization("left_vec").alias("normalized")
    )
    return normalized_df.select("operand_id", "normalized.*")


def _apply_binary_op(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str, str], Column],
    name: str,
) -> DataFrame:
    return read_table(spark, data_dir, "vector_operands").select(
        "operand_id",
        function("left_vec", "right_vec").alias(name),
        vectors.same_length("left_vec", "right_vec").alias("same_length"),
    )


SCALED_VECTORS_SQL = """
SELECT operand_id, if(factor IS NULL, NULL, list_transform(left_vec, lambda v: v * factor)) AS result
FROM vector_operands"""

DOT_PRODUCTS_SQL = """
SELECT operand_id,
       if(left_vec IS NULL OR right_vec IS NULL, NULL, list_reduce(
           list_transform(left_vec[:len(right_vec)], lambda v, j: v * right_vec[j]),
           lambda total, product: total + product, 0::DOUBLE)) AS dot,
       len(left_vec) = len(right_vec) AS same_length
FROM vector_operands"""

VECTOR_SUMS_SQL = """
SELECT operand_id,
       if(len(right_vec) >= len(left_vec), list_transform(left_vec, lambda v, j: v + right_vec[j]), NULL)
           AS result,
       len(left_vec) = len(right_vec) AS same_length
FROM vector_operands"""

VECTOR_DIFFERENCES_SQL = """
SELECT operand_id,
       if(len(right_vec) >= len(left_vec), list_transform(left_vec, lambda v, j: v - right_vec[j]), NULL)
           AS result,
       len(left_vec) = len(right_vec) AS same_length
FROM vector_operands"""

NORMALIZED_VECTORS_SQL = """
SELECT operand_id, divisor, if(divisor IS NULL, NULL, list_transform(left_vec, lambda v: v / divisor)) AS result
FROM (
    SELECT *,
           list_reduce(left_vec, lambda total, v: total + v * v, 0::DOUBLE) AS squares,
           if(isfinite(squares), sqrt(squares + 1e-8), NULL) AS divisor
    FROM vector_operands)"""
