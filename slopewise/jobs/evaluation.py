"""Jobs for model scoring and evaluation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slopewise.frames import create_local_df
from slopewise.functions import utc_day
from slopewise.jobs.inputs import (
    PAIR_WIDTH,
    VALID_PAIRS_SQL,
    is_vector_sql,
    pair_examples,
    point_examples,
    wide_examples,
)
from slopewise.operators import diagnostics, online, scoring, tuning
from slopewise.operators.source_models import screen_states
from slopewise.operators.study import train
from slopewise.optimizers import Batch, BlockBatch, Sgd
from slopewise.sinks import OutputFolder, load_model, save_fits
from slopewise.sources import read_table
from slopewise.threads import run_concurrently


def predict(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train a model on the valid pairs and save it, then reload it and score every pair."""
    folder = OutputFolder(spark, output)
    save_fits(folder, [train(pair_examples(spark, data_dir).in_blocks(), BlockBatch())])
    model = load_model(folder, BlockBatch.name)
    scored_df = scoring.predict(
        read_table(spark, data_dir, "labelled_pairs"), model.weights
    )
    return scored_df.select("pair_id", "prediction", "residual")


def score_start_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid weight vector in ``start_states`` on all pairs and rank them by loss."""
    states = screen_states(read_table(spark, data_dir, "start_states"), PAIR_WIDTH)
    candidates = states.table.where(states.is_usable)
    return scoring.score_candidates(
        pair_examples(spark, data_dir), candidates, "state_id"
    )


def progressive_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an online model's daily progressive validation loss, scoring each flat point before training on it."""
    examples = point_examples(spark, data_dir).ordered_by("loaded_at")
    daily_losses = online.progressive_loss(
        examples.with_column("load_day", utc_day("loaded_at")), Sgd(), "load_day"
    )
    rows = [(day, n_rows, mse, *weights) for day, n_rows, mse, weights in daily_losses]
    return create_local_df(
        spark, rows, "load_day date, n_rows bigint, mse double, w1 double, w2 double"
    )


def cross_validate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate block gradient descent on the pairs, using the ten blocks as folds."""
    return tuning.cross_validate(
        pair_examples(spark, data_dir).in_blocks(), BlockBatch()
    )


def gap_to_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weights from block gradient descent on the pairs with the exact least-squares solution."""
    return diagnostics.gap_to_optimum(
        pair_examples(spark, data_dir).in_blocks(), BlockBatch()
    )


def bootstrap_weights(
    spark: SparkSession, data_dir: str, n_resamples: int = 100, seed: int = 42
) -> DataFrame:
    """Estimate the uncertainty of the batch gradient descent weights by bootstrapping the pairs."""
    return diagnostics.bootstrap_weights(
        pair_examples(spark, data_dir), Batch(), n_resamples, seed
    )


def step_size_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's maximum stable learning rates and condition number before training."""
    loaders = {
        "flat_points": point_examples,
        "labelled_pairs": pair_examples,
        "wide_pairs": wide_examples,
    }
    scans = [
        partial(diagnostics.step_size_limits, loader(spark, data_dir))
        for loader in loaders.values()
    ]
    rows = [
        (name, *limits)
        for name, limits in zip(loaders, run_concurrently(spark, *scans))
    ]
    schema = (
        "table_name string, n_rows bigint, max_batch_rate double, condition_number double, "
        "max_row_rate double, n_overshooting bigint"
    )
    return create_local_df(spark, rows, schema)


STATE_SCORES_SQL = f"""
SELECT state_id, score.*, (rank() OVER (ORDER BY score.mse))::INT AS loss_rank
FROM (
    SELECT state_id, (
        SELECT struct_pack(mse := avg(e * e ORDER BY e), mae := avg(e), max_error := max(e))
        FROM (
            SELECT abs(list_sum(list_transform(features, lambda x, j: x * weights[j])) - label) AS e
            FROM {VALID_PAIRS_SQL})
    ) AS score
    FROM start_states
    WHERE {is_vector_sql("weights", PAIR_WIDTH)})"""
