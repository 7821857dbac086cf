"""Jobs that compare optimizers, row orders and input formats on the flat points."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slopewise.frames import create_local_df
from slopewise.jobs.inputs import (
    POINT_WEIGHT_EXPRS,
    SMALL_BLOCK_SPAN,
    as_point_examples,
    point_examples,
)
from slopewise.model import Fit
from slopewise.operators import comparison, online
from slopewise.operators.averaging import fit_averaged
from slopewise.operators.training import Trainer
from slopewise.optimizers import (
    Adagrad,
    Batch,
    BlockBatch,
    MiniBatch,
    Momentum,
    Normalized,
    Optimizer,
    Sgd,
)
from slopewise.sinks import scratch_folder
from slopewise.sources import Examples, from_pairs, from_records, read_table
from slopewise.threads import run_concurrently

POINT_RECORD_SCHEMA = "point_id bigint, x1 double, x2 double, y double"


class InputFormat(NamedTuple):
    """A layout for the flat points: the column expressions besides ``point_id`` and a function to load examples."""

    columns: tuple[str, ...]
    load: Callable[[DataFrame], Examples]

    def of(self, points: DataFrame) -> DataFrame:
        return points.selectExpr("point_id", *self.columns)


INPUT_FORMATS = {
    "pairs": InputFormat(
        ("array(x1, x2) AS features", "y AS label"),
        partial(from_pairs, width=2, key="point_id"),
    ),
    "flat": InputFormat(("x1", "x2", "y"), as_point_examples),
    "typed": InputFormat(
        ("struct(x1, x2, y) AS record",),
        lambda df: from_records(
            df.select("point_id", "record.*"), POINT_RECORD_SCHEMA, "y", key="point_id"
        ),
    ),
}


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-table mean squared error at each step for four optimizers."""
    optimizers = [Batch(), BlockBatch(), Sgd(), Momentum()]
    return comparison.loss_curves(
        point_examples(spark, data_dir).in_blocks(), optimizers
    )


def compare_optimizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six optimizers by their final loss."""
    optimizers = [Batch(), BlockBatch(), Sgd(), Momentum(), Normalized(), Adagrad()]
    ranking = comparison.rank_optimizers(
        point_examples(spark, data_dir).in_blocks(), optimizers
    )
    return ranking.selectExpr("optimizer", *POINT_WEIGHT_EXPRS, "mse", "loss_rank")


def compare_averaged_optimizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four per-row optimizers, training many small blocks in parallel and averaging the models.

    Unlike in ``compare_optimizers``, no optimizer needs a sequential pass over the full table, so prefer
    this comparison for very large tables.
    """
    examples = point_examples(spark, data_dir).in_key_ranges(SMALL_BLOCK_SPAN)
    ranking = comparison.rank_averaged(
        examples, [Sgd(), Momentum(), Normalized(), Adagrad()]
    )
    return ranking.selectExpr("optimizer", *POINT_WEIGHT_EXPRS, "mse", "loss_rank")


def steps_to_target_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many steps and rows four optimizers need to reduce the excess loss by 90% to 99.99%."""
    examples = point_examples(spark, data_dir).in_blocks()
    optimizers = [Batch(), BlockBatch(), Sgd(), Momentum()]
    return comparison.steps_to_targets(
        examples, optimizers, shares_left=[0.1, 0.01, 0.001, 0.0001]
    )


def compare_row_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive one epoch of SGD is to row order.

    ``mse`` is the loss at the final weights; ``online_mse`` evaluates each row just before its update.
    """
    examples = point_examples(spark, data_dir).in_blocks()
    moments, (by_key, by_block), (by_time,), (by_source,) = run_concurrently(
        spark,
        lambda: Trainer(examples).moments,
        lambda: online.progressive_loss_by_key_and_block(examples, Sgd()),
        lambda: online.progressive_loss(examples.ordered_by("observed_at"), Sgd()),
        lambda: online.progressive_loss(examples.ordered_by("source_id"), Sgd()),
    )
    results = {
        "key": by_key,
        "block": by_block,
        "observed": by_time,
        "source": by_source,
    }
    rows = [
        (name, *result.weights, moments.mse(result.weights), result.mse)
        for name, result in results.items()
    ]
    return create_local_df(
        spark,
        rows,
        "row_order string, w1 double, w2 double, mse double, online_mse double",
    )


def compare_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the same examples as pairs, flat columns and typed records to show that the results match."""
    points = read_table(spark, data_dir, "flat_points")

    def fit_format(name: str, fmt: InputFormat) -> tuple:
        trainer = Trainer(fmt.load(fmt.of(points)).in_blocks())
        fit = trainer.fit(BlockBatch())
        return name, fit.n_rows, *fit.model.weights, trainer.loss(fit.model.weights)

    rows = run_concurrently(
        spark, *(partial(fit_format, name, fmt) for name, fmt in INPUT_FORMATS.items())
    )
    return create_local_df(
        spark,
        rows,
        "input_form string, n_rows bigint, w1 double, w2 double, mse double",
    )


def compare_input_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark five optimizers on the same examples stored as pairs, flat columns and typed records.

    Each format is materialized first; otherwise Spark would optimize all three into the same scan. Fits
    run sequentially with no shared state, so ``seconds`` is the end-to-end time from files to weights.
    The format order rotates because the first run is the slowest. Every fit uses all rows and all
    executors: ``schedule`` is ``averaged_key_ranges`` for normalized gradient descent and ``in_order`` otherwise.
    """
    optimizers = [Batch(), Sgd(), MiniBatch(), Momentum(), Normalized()]
    points = read_table(spark, data_dir, "flat_points")
    tables = {name: fmt.of(points) for name, fmt in INPUT_FORMATS.items()}
    format_names, rows = deque(INPUT_FORMATS), []
    with scratch_folder(spark) as temp_dir:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{temp_dir}/{name}")
                for name, df in tables.items()
            ),
        )
        for optimizer in optimizers:
            for name in format_names:
                start_time = time.perf_counter()
                input_df = spark.read.schema(tables[name].schema).parquet(
                    f"{temp_dir}/{name}"
                )
                schedule, fit = _fit_in_parallel(
                    INPUT_FORMATS[name].load(input_df), optimizer
                )
                seconds = time.perf_counter() - start_time
                rows_per_second = fit.n_rows / seconds
                rows.append(
                    (
                        name,
                        optimizer.name,
                        schedule,
                        fit.n_rows,
                        seconds,
                        rows_per_second,
                        *fit.model.weights,
                    )
                )
            format_names.rotate()
    schema = (
        "input_form string, optimizer string, schedule string, n_rows bigint, seconds double, "
        "rows_per_second double, w1 double, w2 double"
    )
    return create_local_df(spark, rows, schema)


def _fit_in_parallel(examples: Examples, optimizer: Optimizer) -> tuple[str, Fit]:
    if isinstance(optimizer, Normalized):
        return "averaged_key_ranges", fit_averaged(
            examples.in_key_ranges(SMALL_BLOCK_SPAN), optimizer
        )
    return "in_order", Trainer(examples.in_blocks()).fit(optimizer)
