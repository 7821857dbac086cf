"""Retrain each source's model and use a holdout of recent examples to decide whether to promote it.

Training needs only per-source moments, and evaluation only error sums. Both are partially aggregated
before the shuffle, so skewed sources do not increase the shuffle size.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from slopewise.functions import all_finite, is_finite
from slopewise.functions.expressions import double_sql
from slopewise.operators.source_models import SourceModels
from slopewise.optimizers import Batch
from slopewise.plans.joins import lookup_join
from slopewise.plans.moments import aggregate_moments
from slopewise.sinks.folders import checkpoint
from slopewise.sources.examples import Examples


def challenge_models(
    examples: Examples,
    models: SourceModels,
    optimizer: Batch,
    test_period: timedelta = timedelta(weeks=1),
    required_ratio: float = 0.999,
    timestamp_col: str = "loaded_at",
) -> DataFrame:
    """Train a candidate for each source with examples and compare it with the source's current model.

    Examples less than ``test_period`` older than the latest form the test set. The candidate is trained on
    the rest, starting from the current model or from zeros. Returns ``n_train``, ``n_test``, the current
    ``model_id``, the candidate's ``weights``, ``current_mse`` and ``candidate_mse``; undefined or
    non-finite values are null. A candidate with a non-null loss is ``promoted`` if that loss is below
    ``required_ratio`` times the current loss, or if the current loss is null.
    """
    if optimizer.carry:
        raise ValueError("only weights are saved, so the rule cannot carry a mean")
    examples, width = examples.where("source_id IS NOT NULL"), examples.width
    latest_micros = examples.rows.agg(F.max(unix_micros(timestamp_col))).first()[0] or 0
    is_test = col(timestamp_col) > timestamp_micros(
        lit(latest_micros - test_period // timedelta(microseconds=1))
    )
    moments_df = aggregate_moments(
        examples.where(isnull(timestamp_col) | ~is_test), ["source_id"]
    )
    trained_df = moments_df.join(
        models.current("model_id", "weights").hint("merge"), "source_id", "full"
    ).select(
        "source_id",
        "model_id",
        col("n_rows").alias("n_train"),
        col("weights").alias("current"),
        _weights_after_descent(optimizer, width).alias("candidate"),
    )
    model_pairs_df = checkpoint(
        trained_df.withColumn(
            "candidate", when(all_finite("candidate"), col("candidate"))
        )
    )

    model_cols = ("current", "candidate")
    lookup_df = model_pairs_df.select("source_id", struct(*model_cols).alias("_rivals"))
    test_df = lookup_join(
        examples.where(is_test).rows_to_spread,
        lookup_df,
        ["source_id"],
        "left",
        model_pairs_df.count(),
        2 * width,
    )
    losses_df = test_df.groupBy("source_id").agg(
        count("*").alias("n_test"),
        *(_mse(f"_rivals.{name}", width).alias(f"{name}_mse") for name in model_cols),
    )
    is_better_sql = f"current_mse IS NULL OR candidate_mse < {double_sql(required_ratio)} * current_mse"
    active_sources_df = model_pairs_df.join(losses_df, "source_id", "full").where(
        "n_train > 0 OR n_test > 0"
    )
    return active_sources_df.selectExpr(
        "source_id",
        "coalesce(n_train, 0) AS n_train",
        "coalesce(n_test, 0) AS n_test",
        "model_id",
        "candidate AS weights",
        "current_mse",
        "candidate_mse",
        f"candidate_mse IS NOT NULL AND ({is_better_sql}) AS promoted",
    )


def select_winning_models(decisions_df: DataFrame, models: SourceModels) -> DataFrame:
    """Return each source's ``weights``: the candidate's if ``promoted``, otherwise those of its current ``model_id``."""
    promoted_df = decisions_df.where("promoted").selectExpr(
        "source_id", "weights AS candidate"
    )
    current_df = models.current("model_id", "weights")
    return current_df.join(promoted_df, "source_id", "full").selectExpr(
        "source_id",
        "model_id",
        "coalesce(candidate, weights) AS weights",
        "candidate IS NOT NULL AS promoted",
    )


def _weights_after_descent(optimizer: Batch, width: int) -> Column:
    """Run batch gradient descent on each row of ``aggregate_moments``, starting from ``weights`` or zeros."""
    product_indices = np.zeros((width + 1, width + 1), int)
    upper = np.triu_indices(width + 1)
    product_indices[upper] = product_indices.T[upper] = range(len(upper[0]))

    def build_update_sql(j: int) -> str:
        predicted = " + ".join(
            f"products[{product_indices[j, k]}] * w[{k}]" for k in range(width)
        )
        return f"w[{j}] - {double_sql(optimizer.rate)} * (2 * ({predicted} - products[{product_indices[j, width]}]) / n_rows)"

    initial_sql = f"coalesce(weights, array_repeat(0D, {width}))"
    step_sql = ", ".join(map(build_update_sql, range(width)))
    return expr(
        f"aggregate(sequence(1, {optimizer.epochs}), {initial_sql}, (w, epoch) -> array({step_sql}))"
    )


def _mse(weights_col: str, width: int) -> Column:
    error = expr(
        " + ".join(f"features[{j}] * {weights_col}[{j}]" for j in range(width))
        + " - label"
    )
    mse = avg(error * error)
    return when(is_finite(mse), mse)
