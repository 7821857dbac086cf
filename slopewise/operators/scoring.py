"""Predictions, residuals and error metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dense_rank,
    expr,
    get,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
)

from slopewise.errors import NoExamplesError
from slopewise.frames import create_local_df, pages
from slopewise.functions import is_finite, is_vector, weighted_sum
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import Reduction
from slopewise.sources.examples import Examples

CANDIDATES_PER_PASS = 256


class ErrorMetrics(NamedTuple):
    """A model's mean squared error, mean absolute error and maximum absolute error."""

    mse: float
    mae: float
    max_error: float


def predict(
    table: DataFrame,
    weights: Sequence[float],
    features: str = "features",
    label: str | None = "label",
) -> DataFrame:
    """Add ``prediction`` (null for invalid features) and, if ``label`` is given, ``residual``."""
    prediction = when(
        is_vector(features, len(weights)), weighted_sum(features, weights)
    )
    return with_prediction(table, prediction, label)


def with_prediction(
    table: DataFrame, prediction: Column, label: str | None
) -> DataFrame:
    """Add ``prediction`` and, if ``label`` is given, ``residual`` (prediction - label; null for non-finite labels)."""
    scored_df = table.withColumn("prediction", prediction)
    if label is None:
        return scored_df
    return scored_df.withColumn(
        "residual", when(is_finite(label), expr(f"prediction - `{label}`"))
    )


def worst_residuals(
    scored: DataFrame, by: str, key: str, n_places: int = 3
) -> DataFrame:
    """Return each group's top ``n_places`` rows by absolute finite ``residual``, with a 1-based rank in ``place``.

    Rows are deduplicated and ties are broken by ascending key. Each partition first keeps only its local top
    rows per group, which avoids skew from large groups and keeps the deduplication shuffle small.
    """
    sort_cols = F.abs("residual").desc(), key
    local_rank = dense_rank().over(Window.partitionBy(by, "_task").orderBy(*sort_cols))
    finite_df = scored.where(is_finite("residual")).withColumn(
        "_task", spark_partition_id()
    )
    local_top_df = (
        finite_df.withColumn("_rank", local_rank)
        .where(f"_rank <= {n_places}")
        .drop("_task", "_rank")
    )
    ranked_df = local_top_df.distinct().withColumn(
        "place", row_number().over(Window.partitionBy(by).orderBy(*sort_cols))
    )
    return ranked_df.where(f"place <= {n_places}")


def residual_quantiles(
    scored: DataFrame, by: str, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Return ``n_rows`` and the named approximate quantiles of the absolute ``residual`` for each group.

    Mergeable sketches bound memory usage; the rank error is at most ``n_rows / accuracy``.
    """
    approx_quantiles = percentile_approx(
        F.abs("residual"), list(quantiles.values()), accuracy
    )
    groups_df = scored.groupBy(by).agg(
        count("residual").alias("n_rows"), approx_quantiles.alias("_quantiles")
    )
    return groups_df.select(
        by,
        "n_rows",
        *(get("_quantiles", i).alias(name) for i, name in enumerate(quantiles)),
    )


def score_candidates(
    examples: Examples, candidates_df: DataFrame, key: str
) -> DataFrame:
    """Rank weight vectors by loss, returning ``key``, ``mse``, ``mae``, ``max_error`` and ``loss_rank``.

    ``candidates_df`` is a table of configurations with valid ``weights``. Each scan scores one batch of them
    with a matrix product. Identical weight vectors are scored once, which guarantees they share a rank.
    """
    scores: dict[tuple[float, ...], ErrorMetrics] = {}
    named_weights = []
    for batch in pages(candidates_df.select(key, "weights"), CANDIDATES_PER_PASS):
        named_weights += [(name, tuple(weights)) for name, weights in batch]
        unscored = list(
            dict.fromkeys(
                weights
                for _, weights in named_weights[-len(batch) :]
                if weights not in scores
            )
        )
        if unscored:
            scores |= zip(unscored, error_measures(examples, np.array(unscored)))
    if not named_weights and examples.rows.isEmpty():
        raise NoExamplesError()
    losses = np.sort([scores[weights].mse for _, weights in named_weights])
    rows = [
        (name, *scores[w], 1 + int(np.searchsorted(losses, scores[w].mse)))
        for name, w in named_weights
    ]
    key_type = candidates_df.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {key_type}, mse double, mae double, max_error double, loss_rank int"
    )
    return create_local_df(examples.spark, rows, schema)


def error_measures(examples: Examples, weights: np.ndarray) -> list[ErrorMetrics]:
    """Compute error metrics for each row of ``weights`` in a single scan of the examples."""
    reduction = Reduction(
        (len(weights), 3), partial(_compute_error_totals, weights), _merge_error_totals
    )
    summary = PartitionedExamples.as_stored(examples).collect_whole(
        {"totals": reduction}
    )
    if summary is None:
        raise NoExamplesError()
    return [
        ErrorMetrics(*row)
        for row in (
            summary["totals"] / [summary["n_rows"], summary["n_rows"], 1]
        ).tolist()
    ]


def _compute_error_totals(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    errors = np.abs(weights @ rows[:, :-1].T - rows[:, -1])
    return np.column_stack(
        [np.square(errors).sum(axis=1), errors.sum(axis=1), errors.max(axis=1)]
    )


def _merge_error_totals(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.where([False, False, True], np.maximum(first, second), first + second)
