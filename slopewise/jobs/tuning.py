"""Jobs that tune hyperparameters by search or derive them from the data."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slopewise.frames import create_local_df
from slopewise.jobs.inputs import (
    POINT_WEIGHT_EXPRS,
    pair_examples,
    point_examples,
    wide_examples,
)
from slopewise.operators import convergence, scoring, tuning
from slopewise.optimizers import Batch, BlockBatch, Momentum, Sgd
from slopewise.sinks import OutputFolder, save_models


def sweep_learning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep learning rates 1e-9 to 1e-3 on the pairs; flag the best and divergent ones for each of three optimizers."""
    exponents = {
        optimizer_cls(rate=10.0**k): k
        for optimizer_cls in (Batch, BlockBatch, Sgd)
        for k in range(-9, -2)
    }
    trials = tuning.sweep(pair_examples(spark, data_dir).in_blocks(), list(exponents))
    best_trials = tuning.select_best_trials(trials)
    rows = [
        (t.optimizer.name, exponents[t.optimizer], t.mse, t.diverged, t in best_trials)
        for t in trials
    ]
    schema = "optimizer string, rate_exponent int, mse double, diverged boolean, is_best boolean"
    return create_local_df(spark, rows, schema)


def sweep_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search four momentum coefficients and four learning rates for the lowest loss on the flat points."""
    grid = {
        Momentum(rate=10.0**k, beta=b / 100): (b, k)
        for b in (0, 50, 80, 90)
        for k in (-10, -8, -6, -3)
    }
    trials = tuning.sweep(point_examples(spark, data_dir).in_blocks(), list(grid))
    rows = [
        (*grid[t.optimizer], *(t.weights or (None, None)), t.mse, t.diverged)
        for t in trials
    ]
    schema = "beta_percent int, rate_exponent int, w1 double, w2 double, mse double, diverged boolean"
    return create_local_df(spark, rows, schema)


def sweep_block_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loss on the flat points across block counts, for both sequential and parallel training."""
    results_df = tuning.sweep_block_counts(
        point_examples(spark, data_dir), [1, 10, 100, 1000]
    )
    return results_df.selectExpr("optimizer", "n_blocks", *POINT_WEIGHT_EXPRS, "mse")


def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch gradient descent on the flat points until the gradient shrinks a millionfold, up to the epoch limit."""
    result = convergence.fit_until_converged(
        point_examples(spark, data_dir), Batch(epochs=100_000)
    )
    row = (result.n_rows, result.epochs, result.converged, *result.weights, result.mse)
    schema = (
        "n_rows bigint, epochs int, converged boolean, w1 double, w2 double, mse double"
    )
    return create_local_df(spark, [row], schema)


def fit_scaled_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pairs by batch gradient descent on standardised features; the intercept is coordinate 0."""
    optimizer = Batch(rate=0.1, epochs=100)
    intercept, weights = convergence.fit_standardized(
        pair_examples(spark, data_dir), optimizer
    )
    return create_local_df(
        spark, enumerate([intercept, *weights]), "coord int, weight double"
    )


def fit_early_stopping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on nine blocks of wide pairs, validate on the tenth for early stopping, and save the best epoch's model."""
    optimizer = Batch(rate=1e-5, epochs=500)
    examples = wide_examples(spark, data_dir).in_blocks()
    loss_curve_df, best_model = convergence.fit_early_stopping(
        examples, col("block_id") == 9, optimizer
    )
    save_models(OutputFolder(spark, output), [(best_model, asdict(optimizer))])
    return loss_curve_df


def learn_holdout_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a near-optimal model on eight blocks of pairs, save it, and score each pair in the two holdout blocks."""
    examples = pair_examples(spark, data_dir).in_blocks()
    result = convergence.learn(examples.where("block_id < 8"))
    save_models(OutputFolder(spark, output), [(result.model, result.settings)])
    scored_df = scoring.predict(
        examples.where("block_id >= 8").rows, result.model.weights, label=None
    )
    return scored_df.select("pair_id", "label", "prediction").dropDuplicates(
        ["pair_id"]
    )


def learn_wide_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a near-optimal model on the wide pairs and save it."""
    result = convergence.learn(wide_examples(spark, data_dir))
    save_models(OutputFolder(spark, output), [(result.model, result.settings)])
    rows = [
        (j, weight, result.n_rows, result.mse)
        for j, weight in enumerate(result.model.weights, start=1)
    ]
    return create_local_df(
        spark, rows, "coord int, weight double, n_rows bigint, mse double"
    )
