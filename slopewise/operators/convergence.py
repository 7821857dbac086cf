"""Full-batch gradient descent with automatic stopping or step size selection.

Each method scans the examples once. After that, an epoch costs only a small matrix product, so
running thousands of epochs is cheap.
"""

from __future__ import annotations

import math
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, expr

from slopewise.errors import NoExamplesError, require_finite
from slopewise.frames import create_local_df
from slopewise.functions import vec_literal, vec_sub
from slopewise.functions.expressions import MAX_UNROLLED_WIDTH, double_sql
from slopewise.model import Model, split_vector
from slopewise.operators.diagnostics import feature_norms
from slopewise.operators.training import Trainer
from slopewise.optimizers import Batch
from slopewise.plans import affine
from slopewise.plans.moments import GroupMoments, Moments
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import LossFactor, squared_error
from slopewise.sources.examples import Examples


class ConvergenceResult(NamedTuple):
    """The result of batch gradient descent, including whether the gradient met the tolerance."""

    n_rows: int
    epochs: int
    converged: bool
    weights: np.ndarray
    mse: float


def fit_until_converged(
    examples: Examples, optimizer: Batch, tolerance: float = 1e-6
) -> ConvergenceResult:
    """Train until the mean gradient's norm falls to ``tolerance`` times its initial value, up to the epoch limit."""
    if optimizer.carry:
        raise ValueError(
            "a carried mean is not the gradient, so it cannot be tested for convergence"
        )
    trainer = Trainer(examples)
    total = trainer.moments.total
    if not total.n_rows:
        raise NoExamplesError()
    hessian = np.ascontiguousarray(total.gradient_map[:, :-1])
    initial_gradient = total.gradient_map[:, -1].copy()
    weights = np.zeros(examples.width)
    gradient = initial_gradient
    threshold = tolerance * math.hypot(*initial_gradient)
    with np.errstate(all="ignore"):
        for epoch in range(1, optimizer.epochs + 1):
            weights -= optimizer.rate * gradient
            gradient = hessian.dot(weights) + initial_gradient
            gradient_norm = math.hypot(*gradient.tolist())
            if not math.isfinite(gradient_norm):
                require_finite(weights, f"epoch {epoch} of {optimizer.name}")
            elif gradient_norm <= threshold:
                break
    return ConvergenceResult(
        total.n_rows, epoch, gradient_norm <= threshold, weights, trainer.loss(weights)
    )


def fit_early_stopping(
    examples: Examples,
    is_holdout: Column,
    optimizer: Batch,
    max_loss_ratio: float = 0.999,
) -> tuple[DataFrame, Model]:
    """Train until the holdout loss no longer falls below ``max_loss_ratio`` times its previous value.

    Rows matching ``is_holdout`` are excluded from training. Returns the loss curve (``epoch`` from 0,
    ``train_mse``, ``holdout_mse``, ``is_best``) and the model with the lowest holdout loss.
    """
    moments = GroupMoments.scan(
        examples.with_column("held_out", is_holdout.eqNullSafe(True)), "held_out", 2
    )
    if len(moments.groups) < 2:
        raise NoExamplesError(
            "early stopping needs both training and held-out examples"
        )
    step_map = moments[False].step_map(optimizer)
    state, curve, best_model, previous_mse = np.zeros(len(step_map)), [], None, None
    for epoch in range(optimizer.epochs + 1):
        model = Model(*split_vector(state, examples.width), optimizer.name, epoch)
        train_mse, holdout_mse = (
            moments.mse(state[: examples.width], [split]) for split in (False, True)
        )
        curve.append((epoch, train_mse, holdout_mse))
        if best_model is None or holdout_mse < previous_mse:
            best_model = model
        if epoch and not holdout_mse < max_loss_ratio * previous_mse:
            break
        state, previous_mse = affine.apply(step_map, state), holdout_mse
    rows = [(*point, point[0] == best_model.epochs) for point in curve]
    schema = "epoch int, train_mse double, holdout_mse double, is_best boolean"
    return create_local_df(examples.spark, rows, schema), best_model


def fit_standardized(examples: Examples, optimizer: Batch) -> tuple[float, np.ndarray]:
    """Train on standardized features with an intercept; return the intercept and weights in original units.

    A constant feature gets weight 0. Features are shifted by the values of the first example, so
    that a single scan gives numerically stable variances even for values far from zero.
    """
    first_row = examples.rows.select("features").first()
    if first_row is None:
        raise NoExamplesError()
    shifted = Trainer(
        _center_with_intercept(examples, first_row.features)
    ).moments.total
    with np.errstate(all="ignore"):
        means = shifted.products[0, 1:-1] / shifted.n_rows
        variances = shifted.products.diagonal()[1:-1] / shifted.n_rows - means**2
        scales = np.where(variances <= 0, 0.0, variances**-0.5)
        transform = np.diag([1.0, *scales, 1.0])
        transform[1:-1, 0] = -means * scales
        moments = Moments(
            shifted.n_rows, shifted.n_rows, transform @ shifted.products @ transform.T
        )
    fitted = affine.apply_repeatedly(
        moments.step_map(optimizer),
        np.zeros(moments.width * (1 + optimizer.carry)),
        optimizer.epochs,
    )
    require_finite(fitted, f"{optimizer.epochs} epochs on standardised features")
    weights = fitted[1 : moments.width] * scales
    return float(fitted[0] - weights @ (means + first_row.features)), weights


def _center_with_intercept(examples: Examples, origin: list[float]) -> Examples:
    """Return the examples with their features replaced by ``(1, x - origin)``."""
    if examples.width > MAX_UNROLLED_WIDTH:
        features = array_prepend(vec_sub("features", vec_literal(origin)), 1.0)
    else:
        differences = ", ".join(
            f"get(features, {j}) - {double_sql(x)}" for j, x in enumerate(origin)
        )
        features = expr(f"array(1D, {differences})")
    return replace(examples.with_column("features", features), width=examples.width + 1)


class LearnedModel(NamedTuple):
    """A model with its automatically selected settings and its training loss."""

    model: Model
    settings: dict[str, object]
    n_rows: int
    mse: float


def learn(examples: Examples, tolerance: float = 1e-10) -> LearnedModel:
    """Fit a model to near-optimal loss without requiring a learning rate.

    Uses the conjugate gradient method, i.e. momentum descent with the optimal rate and momentum for
    each epoch. It first runs on unscaled features, which yields the minimum-norm solution. If that
    does not converge, it retries on features scaled to unit norm and returns the better result.
    """
    totals = PartitionedExamples.as_stored(examples).collect_whole(
        {"factor": LossFactor(examples.width)}
    )
    if totals is None:
        raise NoExamplesError()
    factor = totals["factor"]
    n_rows = totals["n_rows"]
    attempts = []
    for scaled in (False, True):
        scales = feature_norms(factor) if scaled else np.ones(examples.width)
        with np.errstate(all="ignore"):
            fitted, epochs, converged = _conjugate_descent(
                factor / np.append(scales, 1.0), tolerance
            )
        weights = fitted / scales
        settings = {
            "scaled": scaled,
            "epochs": epochs,
            "tolerance": tolerance,
            "converged": converged,
        }
        model = Model(tuple(weights.tolist()), (), "conjugate", epochs)
        attempts.append(
            LearnedModel(
                model, settings, n_rows, float(squared_error(factor, weights)) / n_rows
            )
        )
        if converged:
            break
    best = min(attempts, key=lambda attempt: (math.isnan(attempt.mse), attempt.mse))
    require_finite(
        best.model.weights, f"epoch {best.model.epochs} of conjugate descent"
    )
    return best


def _conjugate_descent(
    factor: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int, bool]:
    """Run the conjugate gradient method and return the weights, the epoch count and whether it converged.

    Convergence requires each feature's gradient to be negligible relative to that feature's norm.
    """
    features = np.ascontiguousarray(factor[:, :-1])
    residuals = factor[:, -1].copy()
    thresholds = tolerance * feature_norms(factor) * np.linalg.norm(residuals)
    # In exact arithmetic, one epoch per feature would be enough.
    max_epochs = 20 * len(factor)
    weights = np.zeros(features.shape[1])
    direction = 0.0
    previous_sq_norm = math.inf
    for epoch in range(max_epochs):
        gradient = residuals @ features
        if (np.abs(gradient) <= thresholds).all():
            return weights, epoch, True
        sq_norm = gradient @ gradient
        direction = sq_norm / previous_sq_norm * direction - gradient
        residual_delta = features @ direction
        rate = sq_norm / (residual_delta @ residual_delta)
        weights = weights + rate * direction
        residuals = residuals + rate * residual_delta
        previous_sq_norm = sq_norm
    return weights, max_epochs, False
