"""Streaming inference and loss monitoring for deployed models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, get, unix_seconds

from slopewise.functions import utc_hour
from slopewise.operators.gradients import row_gradients
from slopewise.operators.source_models import SourceModels
from slopewise.sinks import OutputFolder
from slopewise.sources import Examples
from slopewise.streaming.feed import Feed

DAY_SECONDS = 24 * 60 * 60
HOURLY_LOSS_SCHEMA = (
    "hour_start timestamp, n_rows bigint, mse double, gradient array<double>"
)


def score_arrivals(
    stream: DataFrame, models: SourceModels, key: str, folder: OutputFolder
) -> Feed:
    """Score each row and append its ``key``, ``model_id`` and ``prediction`` to the ``predictions`` table.

    Each row uses the current model for its source. Joining per micro-batch lets a skewed source be
    split across tasks when the model table is too large to broadcast.
    """
    schema = f"`{key}` {stream.schema[key].dataType.simpleString()}, model_id bigint, prediction double"
    table = folder.table("predictions", schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            models.score(batch_df).select(key, "model_id", "prediction"), batch_id
        )

    return Feed(
        stream.select(key, "source_id", *models.features),
        folder,
        score_batch,
        table.read_appended,
    )


def watch_hourly_loss(
    examples: Examples,
    weights: Sequence[float],
    folder: OutputFolder,
    time_col: str = "observed_at",
) -> Feed:
    """Maintain the ``hourly_loss`` table: ``n_rows``, ``mse`` and mean ``gradient`` per UTC hour of ``time_col``.

    A persistently nonzero gradient indicates that the model needs retraining. Rows are deduplicated
    by key, and late data updates its hour with no lateness limit, so keys can never expire.
    They are therefore stored in the ``counted`` table rather than in executor memory. That table is
    partitioned by day and sorted by hour; duplicates share the same hour, so a micro-batch reads only
    the hours it affects. Use a new output folder when the weights change.
    """
    if not examples.key:
        raise ValueError(
            "telling repeated rows apart from new ones needs examples with a key"
        )
    key = list(examples.key)
    gradient_cols = [f"g{j}" for j in range(examples.width)]
    scored_df = (
        row_gradients(examples.where(col(time_col).isNotNull()), weights)
        .select(
            *key,
            unix_seconds(utc_hour(time_col)).alias("hour"),
            "residual",
            *(get("gradient", j).alias(name) for j, name in enumerate(gradient_cols)),
        )
        .withColumn("day", floor(col("hour") / DAY_SECONDS))
    )
    dedup_table = folder.table("counted", scored_df.schema)
    table = folder.table("hourly_loss", HOURLY_LOSS_SCHEMA)

    def update_hourly_loss(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(key)
        if dedup_table.exists(before=batch_id):
            hours = [row.hour for row in batch_df.select("hour").distinct().collect()]
            hour_filter = col("day").isin(
                {hour // DAY_SECONDS for hour in hours}
            ) & col("hour").isin(hours)
            new_df = new_df.join(
                dedup_table.read_appended(before=batch_id).where(hour_filter),
                key,
                "left_anti",
            )
        dedup_table.append(
            new_df.sortWithinPartitions("day", "hour"), batch_id, partition_by=["day"]
        )
        metrics_df = dedup_table.read().selectExpr(
            "timestamp_seconds(hour) AS hour_start",
            "1L AS n_rows",
            "residual * residual AS mse",
            f"array({', '.join(gradient_cols)}) AS gradient",
        )
        table.replace(
            _aggregate_by_hour(
                metrics_df.unionByName(table.read(before=batch_id)), examples.width
            ),
            batch_id,
        )

    return Feed(scored_df, folder, update_hourly_loss, table.read)


def _aggregate_by_hour(partials_df: DataFrame, width: int) -> DataFrame:
    """Merge partial aggregates into one row per hour, weighting the means by ``n_rows``."""
    mean_exprs = ", ".join(
        f"sum(n_rows * get(gradient, {j})) / sum(n_rows)" for j in range(width)
    )
    return partials_df.groupBy("hour_start").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_rows * mse) / sum(n_rows) AS mse"),
        expr(f"array({mean_exprs}) AS gradient"),
    )
