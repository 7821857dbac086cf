"""Jobs that train, refresh and evaluate one model per source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from slopewise.frames import explode_by_coord
from slopewise.jobs.inputs import (
    CURRENT_MODELS_SQL,
    PAIR_WIDTH,
    POINT_WEIGHT_EXPRS,
    VALID_MODELS_SQL,
    VALID_POINTS_SQL,
    pair_examples,
    point_examples,
    source_models,
)
from slopewise.operators import scoring
from slopewise.operators.groups import fit_groups
from slopewise.operators.promotion import challenge_models, select_winning_models
from slopewise.operators.training import Trainer
from slopewise.optimizers import Batch, Momentum, Normalized, Sgd
from slopewise.sinks import OutputFolder, set_aside
from slopewise.sources.tables import SCHEMAS, read_table, with_file_positions
from slopewise.threads import run_concurrently


def fit_sgd_per_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a global model to all pairs by batch gradient descent, then fine-tune it on each source's pairs with SGD.

    A source whose model diverges gets null weights.
    """
    examples = pair_examples(spark, data_dir)
    trainer = Trainer(examples)
    weights, _ = run_concurrently(
        spark,
        lambda: trainer.final_weights(Batch()),
        lambda: examples.screening.n_input,
    )
    folder = OutputFolder(spark, output) if output else None
    set_aside(examples.screening, folder, n_used=trainer.moments.total.n_rows)
    models_df = fit_groups(examples, "source_id", [Sgd()], weights).selectExpr(
        "source_id",
        "n_rows",
        f"coalesce(weights, array_repeat(double(NULL), {PAIR_WIDTH})) AS weights",
    )
    return explode_by_coord(models_df, weight="weights").select(
        "source_id", "coord", "n_rows", "weight"
    )


def compare_optimizers_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three per-row optimizers on each source's flat points, and flag the one with the lowest MSE per source."""
    optimizers = [Sgd(), Momentum(), Normalized()]
    models_df = fit_groups(
        point_examples(spark, data_dir), "source_id", optimizers, with_loss=True
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY source_id ORDER BY mse NULLS LAST, optimizer)"
    )
    is_best_expr = f"mse IS NOT NULL AND {rank_expr} = 1 AS is_best"
    return models_df.selectExpr(
        "source_id", "optimizer", "n_rows", *POINT_WEIGHT_EXPRS, "mse", is_best_expr
    )


def resume_source_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each source's model with momentum SGD on the flat points loaded since it was saved.

    Finite results are upserted into the ``current_models`` table. A later call with the same
    output folder resumes from that table, so no point is trained on twice. Invalid saved versions
    are written to the ``rejected`` table, and each source's outcome to ``outcomes``.
    """
    folder = OutputFolder(spark, output)
    current_table = folder.table("current_models", SCHEMAS["source_models"])
    outcomes_table = folder.table("outcomes")
    saved_models = source_models(spark, data_dir)
    all_models = replace(
        saved_models, versions=saved_models.versions.unionByName(current_table.read())
    )
    run_concurrently(
        spark,
        lambda: outcomes_table.replace(
            all_models.refreshed(point_examples(spark, data_dir), Momentum(epochs=1))
        ),
        lambda: set_aside(saved_models.screening, folder),
    )
    refreshed_df = outcomes_table.read()
    current_table.upsert(
        refreshed_df.where("weights IS NOT NULL").select(
            *saved_models.versions.columns
        ),
        "source_id",
    )
    velocity_exprs = ("get(velocity, 0) AS v1", "get(velocity, 1) AS v2")
    return refreshed_df.selectExpr(
        "source_id",
        "outcome",
        "n_new",
        *POINT_WEIGHT_EXPRS,
        *velocity_exprs,
        "saved_at",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain each source's model, and promote it only if it beats the current one by 0.1% on the latest week.

    Returns the ``decisions`` table. Each source's winning model is written to ``published_models``, invalid
    points to ``rejected`` and invalid saved versions to ``rejected_models``. Each call overwrites all four tables.
    """
    folder = OutputFolder(spark, output)
    examples = point_examples(spark, data_dir)
    saved_models = source_models(spark, data_dir)
    checks = {**examples.screening.checks, "no_source": isnotnull("source_id")}
    decisions_table = folder.table("decisions")
    run_concurrently(
        spark,
        lambda: decisions_table.replace(
            challenge_models(examples, saved_models, Batch())
        ),
        lambda: set_aside(replace(examples.screening, checks=checks), folder),
        lambda: set_aside(saved_models.screening, folder, table="rejected_models"),
    )
    folder.table("published_models").replace(
        select_winning_models(decisions_table.read(), saved_models)
    )
    counts = ("n_train", "n_test")
    losses = ("current_mse", "candidate_mse")
    return decisions_table.read().selectExpr(
        "source_id", *counts, "model_id", *POINT_WEIGHT_EXPRS, *losses, "promoted"
    )


def predict_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flat point with its source's model version as of the observation time."""
    points_df = with_file_positions(read_table(spark, data_dir, "flat_points"))
    scored_df = source_models(spark, data_dir).score_as_of(
        points_df, "observed_at", label="y"
    )
    return scored_df.select("point_id", "model_id", "prediction", "residual")


def worst_residuals(spark: SparkSession, data_dir: str, n_places: int = 3) -> DataFrame:
    """Return each source's flat points with the largest absolute residuals under its current model."""
    scored_df = _compute_current_residuals(spark, data_dir).select(
        "source_id", "point_id", "model_id", "residual"
    )
    worst_df = scoring.worst_residuals(scored_df, "source_id", "point_id", n_places)
    return worst_df.select("source_id", "place", "point_id", "model_id", "residual")


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of each source's absolute error under its current model."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return scoring.residual_quantiles(
        _compute_current_residuals(spark, data_dir), "source_id", quantiles
    )


def _compute_current_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_models(spark, data_dir).score(
        point_examples(spark, data_dir).rows_to_spread, "label", how="inner"
    )


AS_OF_PREDICTIONS_SQL = f"""
WITH versions AS (
    SELECT * FROM {VALID_MODELS_SQL}
    QUALIFY row_number() OVER (PARTITION BY source_id, saved_at ORDER BY model_id DESC) = 1)
SELECT point_id,
       model_id,
       if(isfinite(x1) AND isfinite(x2), x1 * weights[1] + x2 * weights[2], NULL) AS prediction,
       if(isfinite(y), prediction - y, NULL) AS residual
FROM flat_points AS p
ASOF LEFT JOIN versions AS v ON p.source_id = v.source_id AND p.observed_at >= v.saved_at"""

WORST_RESIDUALS_SQL = f"""
SELECT source_id,
       (row_number() OVER (PARTITION BY source_id ORDER BY abs(residual) DESC, point_id))::INT AS place,
       point_id, model_id, residual
FROM (
    SELECT DISTINCT source_id, point_id, model_id, x1 * weights[1] + x2 * weights[2] - y AS residual
    FROM {VALID_POINTS_SQL} JOIN {CURRENT_MODELS_SQL} USING (source_id))
WHERE isfinite(residual)
QUALIFY place <= 3"""
