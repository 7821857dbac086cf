"""Jobs that report gradients. Those with fixed weights use ``1/j`` for coordinate ``j``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs.inputs import (
    PAIR_WIDTH,
    VALID_PAIRS_SQL,
    WIDE_WIDTH,
    is_vector_sql,
    pair_examples,
    wide_examples,
)
from slopewise.operators import diagnostics, gradients
from slopewise.optimizers import Batch


def row_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual and gradient for each valid pair."""
    gradients_df = gradients.row_gradients(
        pair_examples(spark, data_dir), _reciprocals(PAIR_WIDTH)
    )
    return gradients_df.select("pair_id", "residual", "gradient")


def block_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gradients in each of the ten blocks of pairs."""
    return gradients.block_gradients(
        pair_examples(spark, data_dir).in_blocks(), _reciprocals(PAIR_WIDTH)
    )


def mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gradient over all wide pairs."""
    return gradients.mean_gradient(
        wide_examples(spark, data_dir), _reciprocals(WIDE_WIDTH)
    )


def minibatch_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each block's exact mean gradient with an estimate from about 30 draws per pair."""
    return gradients.minibatch_gradients(
        pair_examples(spark, data_dir).in_blocks(), _reciprocals(PAIR_WIDTH)
    )


def gradient_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track gradient variance across the pairs during batch gradient descent to help choose a mini-batch size."""
    return diagnostics.gradient_noise(pair_examples(spark, data_dir), Batch())


def _reciprocals(width: int) -> list[float]:
    return [1 / coord for coord in range(1, width + 1)]


RESIDUAL_SQL = "(list_reduce(list_transform(features, lambda v, j: v * (1 / j)), lambda a, b: a + b) - label)"

ROW_GRADIENTS_SQL = f"""
SELECT pair_id, residual, list_transform(features, lambda v: 2 * residual * v) AS gradient
FROM (SELECT *, {RESIDUAL_SQL} AS residual FROM {VALID_PAIRS_SQL})"""

BLOCK_GRADIENTS_SQL = f"""
SELECT b::INT AS block_id, j::INT AS coord, count(pair_id) AS n_rows,
       coalesce(sum(gradient[j]), 0) AS gradient_sum
FROM (SELECT b, unnest(range(1, {PAIR_WIDTH} + 1)) AS j FROM range(10) AS blocks(b))
LEFT JOIN ({ROW_GRADIENTS_SQL}) ON b = (pair_id % 10 + 10) % 10
GROUP BY b, j"""

MEAN_GRADIENT_SQL = f"""
WITH residuals AS MATERIALIZED (
    SELECT features, {RESIDUAL_SQL} AS residual
    FROM wide_pairs
    WHERE {is_vector_sql("features", WIDE_WIDTH)} AND isfinite(label))
SELECT j::INT AS coord, count(g) AS n_rows, avg(g) AS gradient
FROM range(1, {WIDE_WIDTH} + 1) AS coords(j)
LEFT JOIN (SELECT generate_subscripts(features, 1) AS j, 2 * residual * unnest(features) AS g FROM residuals)
    USING (j)
GROUP BY j"""
