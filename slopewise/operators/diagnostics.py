"""Gradient descent diagnostics: stable learning rates, gradient noise and the least-squares optimum."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from slopewise.errors import require_finite
from slopewise.frames import create_local_df
from slopewise.operators.training import Trainer
from slopewise.optimizers import Batch, Optimizer
from slopewise.plans import affine
from slopewise.plans.moments import GroupMoments
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.resampling import Resamples
from slopewise.plans.summaries import Reduction, cross_products, squared_error
from slopewise.sources.examples import Examples
from slopewise.threads import run_concurrently

SINGULAR_RATIO = 1e-8
"""No condition number is reported for a Hessian whose smallest-to-largest eigenvalue ratio is at most this."""

RANK_TOLERANCE = 1e-12
"""Relative singular value cutoff at which normalized features are treated as linearly dependent."""

LOSS_ROUNDING = 1e-9
"""Relative tolerance for rounding error that puts the optimal loss above the loss reached by gradient descent."""


class StepSizeLimits(NamedTuple):
    """Learning rate limits.

    Batch descent diverges above ``max_batch_rate``; at least one row's update overshoots above ``max_row_rate``.
    """

    n_rows: int
    max_batch_rate: float | None
    condition_number: float | None
    max_row_rate: float | None
    n_overshooting: int


def step_size_limits(examples: Examples, rate: float = 1e-6) -> StepSizeLimits:
    """Compute the maximum stable learning rates and the number of rows that overshoot at ``rate``, in one scan."""
    summaries = {
        "products": cross_products(examples.width),
        "longest": Reduction((1,), lambda rows: _squared_norms(rows).max(), np.maximum),
        "n_overshooting": Reduction(
            (1,), lambda rows: (_squared_norms(rows) > 1 / rate).sum()
        ),
    }
    totals = PartitionedExamples.as_stored(examples).collect_whole(summaries)
    if totals is None:
        return StepSizeLimits(0, None, None, None, 0)
    n_rows = totals["n_rows"]
    max_sq_norm = totals["longest"].item()
    n_overshooting = int(totals["n_overshooting"][0])
    if max_sq_norm == 0:
        return StepSizeLimits(n_rows, None, None, None, 0)
    hessian = totals["products"][:-1, :-1] * (2 / n_rows)
    if not np.isfinite(hessian).all():
        return StepSizeLimits(n_rows, 0.0, None, 1 / max_sq_norm, n_overshooting)
    min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(hessian)[[0, -1]]
    condition_number = (
        max_eigenvalue / min_eigenvalue
        if min_eigenvalue > SINGULAR_RATIO * max_eigenvalue
        else None
    )
    return StepSizeLimits(
        n_rows, 2 / max_eigenvalue, condition_number, 1 / max_sq_norm, n_overshooting
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.square(rows[:, :-1]).sum(axis=1)


def gradient_noise(examples: Examples, optimizer: Batch) -> DataFrame:
    """Measure the variance of per-row gradients around their mean ``m`` at each ``epoch`` of batch descent, from 0.

    ``signal`` is ``m @ m`` and ``noise`` is the mean of ``(g - m) @ (g - m)``. Their ``noise_ratio``
    approximates the mini-batch size needed for a useful gradient estimate.
    """
    trainer = Trainer(examples)
    weights = np.array(
        [
            np.zeros(examples.width),
            *(step.weights for step in trainer.fit(optimizer).steps),
        ]
    )
    means = affine.apply(trainer.moments.total.gradient_map, weights)
    squared_deviations = Reduction(
        (len(weights),), partial(_gradient_squared_deviations, weights, means)
    )
    totals = PartitionedExamples.as_stored(examples).collect_whole(
        {"scatter": squared_deviations}
    )
    metrics = zip(
        np.square(means).sum(axis=1).tolist(),
        (totals["scatter"] / totals["n_rows"]).tolist(),
    )
    rows = [
        (i, signal, noise, noise / signal if signal else None)
        for i, (signal, noise) in enumerate(metrics)
    ]
    return create_local_df(
        examples.spark,
        rows,
        "epoch int, signal double, noise double, noise_ratio double",
    )


def _gradient_squared_deviations(
    weights: np.ndarray, means: np.ndarray, rows: np.ndarray
) -> list[float]:
    features = np.ascontiguousarray(rows[:, :-1].T)
    loss_derivatives = 2 * (weights @ features - rows[:, -1])
    deviations = (
        derivative * features - mean[:, None]
        for derivative, mean in zip(loss_derivatives, means)
    )
    return [np.vdot(deviation, deviation) for deviation in deviations]


def gap_to_optimum(examples: Examples, optimizer: Optimizer) -> DataFrame:
    """Compare the exact least-squares weight with the trained weight per ``coord``, and report both losses."""
    moments = GroupMoments.scan_with_factors(examples, "block_id", examples.n_blocks)
    fitted = np.array(Trainer(examples, moments).fit(optimizer).model.weights)
    factor = moments.total_factor
    optimum = least_squares(factor)
    optimal_mse, mse, initial_mse = (
        squared_error(factor, np.array([optimum, fitted, 0 * fitted]))
        / moments.total.n_rows
    )
    if optimal_mse > mse * (1 + LOSS_ROUNDING) + initial_mse * LOSS_ROUNDING**2:
        raise ArithmeticError(
            f"least squares came to a loss of {optimal_mse}, but descent reached {mse}"
        )
    rows = [
        (j + 1, optimum[j], fitted[j], min(optimal_mse, mse), mse)
        for j in range(examples.width)
    ]
    schema = "coord int, optimum_weight double, descent_weight double, optimum_mse double, descent_mse double"
    return create_local_df(examples.spark, rows, schema)


def least_squares(factor: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares weights for a loss factor.

    Rank is determined on normalized features, so that small-scale features are not dropped.
    """
    norms = feature_norms(factor)
    u, singular_values, vt = np.linalg.svd(factor[:, :-1] / norms, full_matrices=False)
    rank = int((singular_values > RANK_TOLERANCE * singular_values[0]).sum())
    weights = (
        vt[:rank].T @ (-factor[:, -1] @ u[:, :rank] / singular_values[:rank]) / norms
    )
    # Zero out rounding error in the null space, which dividing by a small feature norm would amplify.
    null_basis, _ = np.linalg.qr(
        np.where(np.abs(vt[rank:]) > RANK_TOLERANCE, vt[rank:] / norms, 0.0).T
    )
    return weights - null_basis @ (null_basis.T @ weights)


def feature_norms(factor: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each feature column of a loss factor, or 1 for an all-zero feature."""
    norms = np.linalg.norm(factor[:, :-1], axis=0)
    return np.where(norms > 0, norms, 1.0)


def bootstrap_weights(
    examples: Examples, optimizer: Batch, n_resamples: int = 100, seed: int = 42
) -> DataFrame:
    """Return the fitted ``weight`` per ``coord`` and its ``std_error`` over refits on Poisson(1) resamples.

    All resamples are computed as row weights in a single pass and are never materialized.
    """
    examples, resamples = examples.in_blocks(1), Resamples(
        1.0, seed, range(1, n_resamples + 1)
    )
    fit, moments = run_concurrently(
        examples.spark,
        lambda: Trainer(examples).fit(optimizer),
        lambda: resamples.moments(examples),
    )
    step_maps = np.array(
        [moments[resample_id].step_map(optimizer) for resample_id in sorted(moments)]
    )
    refits = affine.apply_repeatedly(
        step_maps, np.zeros(step_maps.shape[:2]), optimizer.epochs
    )[:, : examples.width]
    require_finite(refits, "refitting on a resample")
    rows = _to_coord_rows(fit.model.weights, refits.std(axis=0, ddof=1))
    return create_local_df(
        examples.spark, rows, "coord int, weight double, std_error double"
    )


def _to_coord_rows(*vectors: Sequence[float]) -> list[tuple]:
    return [(coord, *values) for coord, values in enumerate(zip(*vectors), start=1)]
