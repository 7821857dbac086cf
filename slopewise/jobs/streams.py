"""Jobs that read a table as a file stream.

Each job processes the available data and returns the cumulative result. When rerun with the same
``output`` folder, it resumes from its checkpoint. A backlog is processed in micro-batches of about
``batch_bytes``, so a crash loses at most one micro-batch of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise import streaming
from slopewise.functions import is_finite
from slopewise.jobs.inputs import (
    CURRENT_MODELS_SQL,
    POINT_WEIGHT_EXPRS,
    VALID_POINTS_SQL,
    as_point_examples,
    source_models,
)
from slopewise.jobs.loading import PARSED_LINES_SQL, record_tables
from slopewise.optimizers import Batch, Sgd
from slopewise.sinks import OutputFolder
from slopewise.sources import Examples, read_stream

BATCH_BYTES = 64 << 30
DEPLOYED_WEIGHTS = (1.5, 2.0)


def stream_load_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream raw lines into a typed table, quarantine invalid lines, and maintain counts per file."""
    folder = OutputFolder(spark, output)
    lines_df = read_stream(
        spark, data_dir, "raw_records", maxBytesPerTrigger=batch_bytes
    )
    return streaming.load_lines(
        lines_df, record_tables(folder, streamed=True), folder
    ).catch_up()


def stream_fit_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update a batch gradient descent model of all flat points, without rereading earlier ones."""
    examples = _read_example_stream(spark, data_dir, batch_bytes)
    folder = OutputFolder(spark, output)
    stream = streaming.keep_batch_model(examples, Batch(), folder)
    return stream.catch_up().selectExpr("n_rows", *POINT_WEIGHT_EXPRS, "mse")


def stream_hourly_steps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train an online model on the flat points, with one mini-batch per hour of arrival."""
    examples = _read_example_stream(spark, data_dir, batch_bytes)
    folder = OutputFolder(spark, output)
    stream = streaming.keep_hourly_steps(examples, 1e-6, folder)
    return stream.catch_up().selectExpr(
        "hour_start", "n_rows", "mse_before", *POINT_WEIGHT_EXPRS
    )


def stream_sgd_per_source(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain one online model per source, updated with SGD as its flat points arrive."""
    examples = _read_example_stream(spark, data_dir, batch_bytes)
    folder = OutputFolder(spark, output)
    models_df = streaming.keep_group_models(
        examples, "source_id", Sgd(), folder
    ).catch_up()
    return models_df.selectExpr(
        "source_id",
        "n_rows",
        "last_at AS last_loaded_at",
        *POINT_WEIGHT_EXPRS,
        "online_mse",
    )


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score incoming flat points, labelled or not, with their source's current model."""
    points_df = read_stream(
        spark, data_dir, "flat_points", maxBytesPerTrigger=batch_bytes
    )
    valid_df = points_df.where(is_finite("x1") & is_finite("x2"))
    models = source_models(spark, data_dir)
    return streaming.score_arrivals(
        valid_df, models, "point_id", OutputFolder(spark, output)
    ).catch_up()


def stream_loss_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Monitor the deployed model's loss and mean gradient in hourly event-time windows, to decide when to retrain."""
    examples = _read_example_stream(spark, data_dir, batch_bytes)
    folder = OutputFolder(spark, output)
    hourly_df = streaming.watch_hourly_loss(
        examples, DEPLOYED_WEIGHTS, folder
    ).catch_up()
    return hourly_df.selectExpr(
        "hour_start",
        "n_rows",
        "mse",
        "get(gradient, 0) AS g1",
        "get(gradient, 1) AS g2",
    )


def _read_example_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int
) -> Examples:
    return as_point_examples(
        read_stream(spark, data_dir, "flat_points", maxBytesPerTrigger=batch_bytes)
    )


FILE_COUNTS_SQL = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS n_accepted, count(*) FILTER (status != 'ok') AS n_rejected
FROM {PARSED_LINES_SQL}
GROUP BY file_name"""

CURRENT_PREDICTIONS_SQL = f"""
SELECT point_id, model_id, x1 * weights[1] + x2 * weights[2] AS prediction
FROM flat_points LEFT JOIN {CURRENT_MODELS_SQL} USING (source_id)
WHERE isfinite(x1) AND isfinite(x2)"""

HOURLY_LOSS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', observed_at)) AS hour_start,
       count(*) AS n_rows, avg(e * e) AS mse, avg(2 * e * x1) AS g1, avg(2 * e * x2) AS g2
FROM (SELECT DISTINCT *, {DEPLOYED_WEIGHTS[0]} * x1 + {DEPLOYED_WEIGHTS[1]} * x2 - y AS e FROM {VALID_POINTS_SQL})
WHERE observed_at IS NOT NULL
GROUP BY 1"""
