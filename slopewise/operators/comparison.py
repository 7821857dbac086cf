"""Compare optimizers by their per-step weights, loss curves and final loss."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slopewise.frames import explode_by_coord, create_local_df
from slopewise.model import Fit
from slopewise.operators.averaging import fit_all_averaged
from slopewise.operators.diagnostics import least_squares
from slopewise.operators.training import Trainer
from slopewise.optimizers import Optimizer, PerRowOptimizer
from slopewise.sources.examples import Examples


def pivot_weights_by_optimizer(
    history: DataFrame, optimizers: Sequence[str]
) -> DataFrame:
    """Pivot a history table to one row per ``step`` and ``coord``, with a ``w_<optimizer>`` column per optimizer."""
    weights_df = explode_by_coord(
        history.select("optimizer", "step", "weights"), weight="weights"
    )
    columns = (
        expr(f"max(weight) FILTER (WHERE optimizer = '{name}') AS w_{name}")
        for name in optimizers
    )
    return weights_df.groupBy("step", "coord").agg(*columns)


def loss_curves(examples: Examples, optimizers: Sequence[Optimizer]) -> DataFrame:
    """Return the ``mse`` over all examples after each ``step`` of each ``optimizer``; step 0 is the initial loss."""
    trainer = Trainer(examples)
    rows = []
    for fit in trainer.fit_all(optimizers):
        rows.append((fit.optimizer.name, 0, trainer.loss([0.0] * examples.width)))
        rows += [
            (fit.optimizer.name, step.step, trainer.loss(step.weights))
            for step in fit.steps
        ]
    return create_local_df(
        examples.spark, rows, "optimizer string, step int, mse double"
    )


def rank_optimizers(examples: Examples, optimizers: Sequence[Optimizer]) -> DataFrame:
    """Return each ``optimizer`` with its final ``weights``, ``mse`` and ``loss_rank``, breaking ties by name."""
    trainer = Trainer(examples)
    return _rank_fits(trainer, trainer.fit_all(optimizers))


def rank_averaged(
    examples: Examples, optimizers: Sequence[PerRowOptimizer]
) -> DataFrame:
    """Like ``rank_optimizers``, but train the blocks in parallel with parameter averaging instead of sequentially."""
    return _rank_fits(
        Trainer(examples.in_blocks(1)), fit_all_averaged(examples, optimizers)
    )


def _rank_fits(trainer: Trainer, fits: Sequence[Fit]) -> DataFrame:
    results = [
        (fit.optimizer.name, fit.model.weights, trainer.loss(fit.model.weights))
        for fit in fits
    ]
    results.sort(
        key=lambda result: (math.inf if math.isnan(result[2]) else result[2], result[0])
    )
    rows = [(*result, rank) for rank, result in enumerate(results, start=1)]
    schema = "optimizer string, weights array<double>, mse double, loss_rank int"
    return create_local_df(trainer.examples.spark, rows, schema)


def steps_to_targets(
    examples: Examples, optimizers: Sequence[Optimizer], shares_left: Sequence[float]
) -> DataFrame:
    """Find when each ``optimizer`` reduces the optimality gap to ``share_left`` of its initial value.

    ``target_mse`` is the corresponding loss and ``step`` is the first step to reach it. ``rows_seen`` is
    the cumulative row count at that step, which makes different batch sizes comparable. ``step`` and
    ``rows_seen`` are null if the target is never reached.
    """
    trainer = Trainer(examples)
    fits = trainer.fit_all(optimizers)
    initial_mse, optimal_mse = map(
        trainer.loss,
        (np.zeros(examples.width), least_squares(trainer.moments.total_factor)),
    )
    rows = []
    for fit, share_left in product(fits, shares_left):
        target_mse = optimal_mse + share_left * (initial_mse - optimal_mse)
        progress = zip(fit.steps, accumulate(step.n_rows for step in fit.steps))
        reached = (
            (step.step, rows_seen)
            for step, rows_seen in progress
            if trainer.loss(step.weights) <= target_mse
        )
        rows.append(
            (fit.optimizer.name, share_left, target_mse, *next(reached, (None, None)))
        )
    schema = "optimizer string, share_left double, target_mse double, step int, rows_seen bigint"
    return create_local_df(examples.spark, rows, schema)
