"""Incremental training of a single model on a stream of examples.

The state holds sufficient statistics rather than rows. Each micro-batch is merged into them and
the weights are recomputed, so the result does not depend on arrival order or batch size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, unix_seconds

from slopewise.errors import require_finite
from slopewise.frames import create_local_df
from slopewise.functions import utc_hour
from slopewise.model import initialize_model
from slopewise.optimizers import Batch, BlockBatch
from slopewise.plans import affine
from slopewise.plans.moments import Moments
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import LossFactor, cross_products, squared_error
from slopewise.sinks import OutputFolder
from slopewise.sources.examples import EXAMPLE_COLUMNS, Examples
from slopewise.streaming.feed import Feed

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "products array<double>, factor array<double>"
MODEL_SCHEMA = f"n_rows bigint, weights array<double>, mse double, {SUMMARY_SCHEMA}"
HOURLY_SCHEMA = f"hour_start timestamp, n_rows bigint, mse_before double, weights array<double>, {SUMMARY_SCHEMA}"

TYPICAL_HOURS = 31 * 24
"""Expected number of distinct hours per micro-batch. Exceeding it uses more memory but is still correct."""


def keep_batch_model(
    examples: Examples, optimizer: Batch, folder: OutputFolder
) -> Feed:
    """After each micro-batch, refit batch gradient descent on all examples so far and write the ``model`` table.

    Its single row has ``n_rows``, ``weights`` and ``mse``; the last two are null until an example arrives.
    Non-finite weights are written with a warning, since the fit may still converge with later examples.
    """
    table = folder.table("model", MODEL_SCHEMA)
    width = examples.width
    untrained_df = create_local_df(
        folder.spark, [(0, None, None, None, None)], MODEL_SCHEMA
    )
    initial_state = initialize_model(None, optimizer, width).vector

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        stored_rows = table.read(before=batch_id).where("n_rows > 0").collect()
        model_df = untrained_df
        if summaries := stored_rows + _collect_summaries(
            PartitionedExamples.as_stored(examples.of_batch(batch_df))
        ):
            stats = _ExampleStats.of(summaries, width)
            weights = affine.apply_repeatedly(
                stats.moments.step_map(optimizer), initial_state, optimizer.epochs
            )[:width]
            if not np.isfinite(weights).all():
                log.warning(
                    "the weights after batch %d are not finite; try a lower rate",
                    batch_id,
                )
            row = stats.moments.n_rows, weights, stats.mse(weights), *stats.flattened
            model_df = create_local_df(folder.spark, [row], MODEL_SCHEMA)
        table.replace(model_df, batch_id)

    def read_model() -> DataFrame:
        return (table.read() if table.exists() else untrained_df).drop(
            "products", "factor"
        )

    return Feed(
        examples.rows.select(*EXAMPLE_COLUMNS), folder, update_model, read_model
    )


def keep_hourly_steps(
    examples: Examples, rate: float, folder: OutputFolder, time_col: str = "loaded_at"
) -> Feed:
    """Take one mean-gradient step per UTC hour of ``time_col`` and record it in the ``history`` table.

    Each hourly row has ``n_rows``, the pre-step loss ``mse_before`` and the post-step ``weights``. It
    also stores the hour's summaries, so a micro-batch only recomputes from the earliest hour it affects.
    For an in-order stream, that is the latest, still incomplete hour.
    """
    table = folder.table("history", HOURLY_SCHEMA)
    optimizer = BlockBatch(rate)
    hourly = examples.where(col(time_col).isNotNull()).with_column(
        "hour", unix_seconds(utc_hour(time_col))
    )

    def update_history(batch_df: DataFrame, batch_id: int) -> None:
        summaries = _collect_summaries(
            PartitionedExamples.as_stored(
                hourly.of_batch(batch_df), ["hour"], TYPICAL_HOURS
            )
        )
        if not summaries:
            return
        weights = np.zeros(examples.width)
        needs_recompute = unix_seconds("hour_start") >= summaries[0]["hour"]
        if table.exists(before=batch_id):
            history_df = table.read(before=batch_id).withColumn(
                "hour", unix_seconds("hour_start")
            )
            summaries += history_df.where(needs_recompute).collect()
            if (
                last_unchanged := history_df.where(~needs_recompute)
                .orderBy(desc("hour"))
                .first()
            ):
                weights = np.array(last_unchanged.weights)
        steps_df = create_local_df(
            folder.spark, _hourly_steps(optimizer, weights, summaries), HOURLY_SCHEMA
        )
        table.replace_where(needs_recompute, steps_df, batch_id)

    stream = hourly.rows.select("hour", *EXAMPLE_COLUMNS)
    return Feed(
        stream, folder, update_history, lambda: table.read().drop("products", "factor")
    )


@dataclass(frozen=True, eq=False)
class _ExampleStats:
    """Sufficient statistics for a set of examples.

    The loss uses a ``LossFactor`` because moments suffer catastrophic cancellation near a perfect fit.
    """

    moments: Moments
    factor: np.ndarray

    @classmethod
    def of(cls, summaries: Iterable[Mapping], width: int) -> _ExampleStats:
        """Merge stored and new summaries, each with ``n_rows``, ``products`` and ``factor``."""
        row_counts, *matrices = zip(
            *map(itemgetter("n_rows", "products", "factor"), summaries)
        )
        products, factors = (
            np.array([np.reshape(x, (width + 1, -1)) for x in column])
            for column in matrices
        )
        with np.errstate(all="ignore"):
            moments = Moments(sum(row_counts), sum(row_counts), products.sum(axis=0))
            return cls(moments, reduce(LossFactor(width).combine, factors))

    @property
    def flattened(self) -> tuple[np.ndarray, np.ndarray]:
        return self.moments.products.ravel(), self.factor.ravel()

    def mse(self, weights: np.ndarray) -> float:
        return float(squared_error(self.factor, weights)) / self.moments.n_rows


def _collect_summaries(examples: PartitionedExamples) -> list[Mapping]:
    return examples.collect(
        {
            "products": cross_products(examples.width),
            "factor": LossFactor(examples.width),
        }
    )


def _hourly_steps(
    optimizer: BlockBatch, weights: np.ndarray, summaries: Iterable[Mapping]
) -> Iterator[tuple]:
    """Merge the summaries by hour and yield one history row per hour, starting from ``weights``."""
    for hour, hour_summaries in groupby(
        sorted(summaries, key=itemgetter("hour")), itemgetter("hour")
    ):
        hour_start = datetime.fromtimestamp(hour, UTC)
        stats = _ExampleStats.of(hour_summaries, len(weights))
        mse_before = stats.mse(weights)
        weights = affine.apply(stats.moments.step_map(optimizer), weights)
        require_finite(weights, f"the hour from {hour_start}")
        yield hour_start, stats.moments.n_rows, mse_before, weights, *stats.flattened
