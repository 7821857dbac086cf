"""Compute the squared-error gradient ``g = 2 * (x @ w - y) * x`` at given weights: per row, per block and overall."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from slopewise.frames import create_local_df
from slopewise.functions import vec_scale, weighted_sum
from slopewise.functions.expressions import MAX_UNROLLED_WIDTH
from slopewise.operators.blocks import all_block_ids
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.resampling import Resamples, WeightedTotal
from slopewise.plans.summaries import Reduction
from slopewise.sources.examples import Examples


def row_gradients(examples: Examples, weights: Sequence[float]) -> DataFrame:
    """Return the examples with added ``residual`` (``x @ w - y``) and ``gradient`` columns."""
    if examples.width > MAX_UNROLLED_WIDTH:
        gradient = vec_scale("features", expr("2 * residual"))
    else:
        gradient = array(
            *(expr(f"2 * residual * get(features, {j})") for j in range(examples.width))
        )
    return _with_residual(examples, weights).withColumn("gradient", gradient)


def block_gradients(examples: Examples, weights: Sequence[float]) -> DataFrame:
    """Return ``n_rows`` and ``gradient_sum`` per ``block_id`` and ``coord``; both are zero for an empty block."""
    elements_df = (
        _with_residual(examples, weights)
        .selectExpr("block_id", "residual", "posexplode(features) AS (position, x)")
        .selectExpr("block_id", "position + 1 AS coord", "2 * residual * x AS g")
    )
    if examples.n_blocks is not None:
        blocks_df = all_block_ids(examples.spark, examples.n_blocks)
        grid_df = blocks_df.selectExpr(
            "block_id", f"explode(sequence(1, {examples.width})) AS coord"
        )
        elements_df = elements_df.unionByName(grid_df, allowMissingColumns=True)
    return elements_df.groupBy("block_id", "coord").agg(
        expr("count(g) AS n_rows"), expr("coalesce(sum(g), 0D) AS gradient_sum")
    )


def minibatch_gradients(
    examples: Examples,
    weights: Sequence[float],
    draws_per_row: float = 30.0,
    seed: int = 42,
) -> DataFrame:
    """Return a resample's mean ``gradient`` and the ``exact_gradient`` per ``block_id`` and ``coord``.

    ``n_draws`` and ``n_rows`` are their respective sample sizes; a mean is null if its sample is empty.
    """
    resample = Resamples(draws_per_row, seed, range(1, 2))
    totals = resample.totals(
        examples,
        (examples.width,),
        partial(gradient_sum, _validate_weights(examples, weights)),
    )
    empty_total = WeightedTotal(0, np.zeros(examples.width))
    rows = []
    for block in examples.blocks:
        exact, sampled = totals.get(block, (empty_total, empty_total))
        means = enumerate(zip(_mean(sampled), _mean(exact)), start=1)
        rows += [
            (block, coord, exact.count, sampled.count, *pair) for coord, pair in means
        ]
    schema = "block_id int, coord int, n_rows bigint, n_draws bigint, gradient double, exact_gradient double"
    return create_local_df(examples.spark, rows, schema)


def mean_gradient(examples: Examples, weights: Sequence[float]) -> DataFrame:
    """Return ``n_rows`` and the mean ``gradient`` per ``coord``; the gradient is null if there are no examples."""
    total = gradient_total(examples, weights)
    rows = [
        (coord, total.count, mean) for coord, mean in enumerate(_mean(total), start=1)
    ]
    return create_local_df(
        examples.spark, rows, "coord int, n_rows bigint, gradient double"
    )


def gradient_total(examples: Examples, weights: Sequence[float]) -> WeightedTotal:
    """Count the examples and sum their gradients in one scan."""
    reduction = Reduction(
        (examples.width,), partial(gradient_sum, _validate_weights(examples, weights))
    )
    totals = PartitionedExamples.as_stored(examples).collect_whole({"total": reduction})
    return (
        WeightedTotal(totals["n_rows"], totals["total"])
        if totals
        else WeightedTotal(0, np.zeros(examples.width))
    )


def gradient_sum(
    weights: np.ndarray, rows: np.ndarray, times: np.ndarray | float = 1.0
) -> np.ndarray:
    """Sum the gradients of a matrix of examples, using ``times`` as the sample weights."""
    features, labels = rows[:, :-1], rows[:, -1]
    return (2 * times * (features @ weights - labels)) @ features


def _mean(total: WeightedTotal) -> list[float | None]:
    return (
        (total.value / total.count).tolist()
        if total.count
        else [None] * len(total.value)
    )


def _validate_weights(examples: Examples, weights: Sequence[float]) -> np.ndarray:
    if len(weights) != examples.width:
        raise ValueError(
            f"{examples.width} features need as many weights, not {len(weights)}"
        )
    return np.asarray(weights, dtype=float)


def _with_residual(examples: Examples, weights: Sequence[float]) -> DataFrame:
    prediction = weighted_sum("features", _validate_weights(examples, weights))
    return examples.rows.withColumn("residual", prediction - col("label"))
