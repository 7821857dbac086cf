"""Optimizers and their hyperparameters.

All optimizers minimise the squared error of a linear model. With features ``x``, label ``y`` and
weights ``w``, the gradient of one example is ``g = 2 * (x @ w - y) * x``. An epoch processes the
blocks in ascending order, and the rows within each block in key order.

The three optimizer families differ in how they can be distributed; see ``slopewise.plans``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, MutableSequence, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np

from slopewise.errors import require_positive


@dataclass(frozen=True)
class Optimizer:
    """Base class for optimizers, holding the learning rate and the number of epochs."""

    name: ClassVar[str]

    rate: float = 1e-6
    epochs: int = 3

    def __post_init__(self) -> None:
        require_positive("rate", self.rate)
        require_positive("epochs", self.epochs)

    @property
    def has_memory(self) -> bool:
        """Whether the optimizer keeps a state vector in addition to the weights."""
        return False


@dataclass(frozen=True)
class MeanGradientOptimizer(Optimizer):
    """An optimizer that updates the weights using the mean gradient of a batch of rows."""


@dataclass(frozen=True)
class Batch(MeanGradientOptimizer):
    """Full-batch gradient descent, with one step per epoch: ``w -= rate * mean(g)``.

    With ``carry``, the previous mean is added to the sum: ``m = (m + sum(g)) / n``, then ``w -= rate * m``.
    """

    name: ClassVar[str] = "batch"

    epochs: int = 10
    carry: bool = False

    @property
    def has_memory(self) -> bool:
        return self.carry


@dataclass(frozen=True)
class BlockBatch(MeanGradientOptimizer):
    """Gradient descent with one step per block, using the mean gradient of all its rows."""

    name: ClassVar[str] = "block_batch"


@dataclass(frozen=True)
class MiniBatch(MeanGradientOptimizer):
    """Gradient descent with one step per block, using the mean gradient of a fresh resample of its rows.

    Each row's draw count is Poisson-distributed with mean ``draws_per_row``, so 0.3 samples about
    30% of a block and 30 samples every row about thirty times.
    """

    name: ClassVar[str] = "minibatch"

    draws_per_row: float = 30.0
    seed: int = 42

    def __post_init__(self) -> None:
        super().__post_init__()
        require_positive("draws_per_row", self.draws_per_row)


@dataclass(frozen=True)
class PerRowOptimizer(Optimizer):
    """An optimizer that updates the weights after every row.

    With ``in_turn``, rows are processed sequentially, one task at a time, instead of in parallel. This
    is faster for small tables and needs no matrices, so it supports any number of features.
    """

    in_turn: bool = field(default=False, kw_only=True)

    def learn(
        self,
        rows: Iterable[Sequence],
        state: MutableSequence,
        sqrt: Callable = math.sqrt,
    ) -> None:
        """Update ``state`` (weights, then optimizer state) in place from ``rows`` (features, then label).

        The entries are floats, or arrays with one element per model to train several models at once.
        """
        raise NotImplementedError


@dataclass(frozen=True)
class LinearOptimizer(PerRowOptimizer):
    """A per-row optimizer whose update is linear in the row's error, so updates compose into affine maps.

    ``learn`` is only needed with ``in_turn``, or when there are too many features for such a map.
    """


@dataclass(frozen=True)
class Sgd(LinearOptimizer):
    """Stochastic gradient descent: per row, ``w -= rate * g``."""

    name: ClassVar[str] = "sgd"

    def learn(
        self,
        rows: Iterable[Sequence],
        state: MutableSequence,
        sqrt: Callable = math.sqrt,
    ) -> None:
        weights = np.array(state)
        for row in rows:
            weights -= self.rate * _gradient(row, weights)
        state[:] = weights


@dataclass(frozen=True)
class Momentum(LinearOptimizer):
    """SGD with momentum: per row, ``v = beta * v + rate * g``, then ``w -= v``. The velocity is never reset."""

    name: ClassVar[str] = "momentum"

    beta: float = 0.9

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 <= self.beta < 1:
            raise ValueError(f"beta must be at least 0 and below 1, not {self.beta!r}")

    @property
    def has_memory(self) -> bool:
        return True

    def learn(
        self,
        rows: Iterable[Sequence],
        state: MutableSequence,
        sqrt: Callable = math.sqrt,
    ) -> None:
        weights, velocity = np.split(np.array(state), 2)
        for row in rows:
            velocity = self.beta * velocity + self.rate * _gradient(row, weights)
            weights -= velocity
        state[:] = np.concatenate([weights, velocity])


def _gradient(row: Sequence, weights: np.ndarray) -> np.ndarray:
    features = np.array(row[:-1])
    return 2.0 * ((features * weights).sum(axis=0) - row[-1]) * features


@dataclass(frozen=True)
class AdaptiveOptimizer(PerRowOptimizer):
    """A per-row optimizer that adapts its step size to the gradient magnitude.

    These optimizers can amplify rounding errors, so they sum strictly left to right and give bit-identical
    results on floats and arrays. In sequential training all other tasks wait on the update loop, so each
    optimizer also has an unrolled fast path for the common two-feature case, which halves its runtime.
    """

    eps: float = 1e-8

    def __post_init__(self) -> None:
        super().__post_init__()
        require_positive("eps", self.eps)


@dataclass(frozen=True)
class Normalized(AdaptiveOptimizer):
    """Normalized SGD, with a nearly constant step length: per row, ``w -= g * rate / sqrt(g @ g + eps)``.

    The update changes abruptly with the sign of the error, so a single model is always trained sequentially.
    To use all executors, average over key ranges with ``fit_averaged`` or ``fit_in_ranges``.
    """

    name: ClassVar[str] = "normalized"

    rate: float = 0.0025

    def learn(
        self,
        rows: Iterable[Sequence],
        state: MutableSequence,
        sqrt: Callable = math.sqrt,
    ) -> None:
        rate, eps, width = self.rate, self.eps, len(state)
        if width == 2:
            w1, w2 = state
            for x1, x2, y in rows:
                dloss = 2.0 * (x1 * w1 + x2 * w2 - y)
                g1, g2 = x1 * dloss, x2 * dloss
                scale = rate * (1.0 / sqrt(g1 * g1 + g2 * g2 + eps))
                w1, w2 = w1 - g1 * scale, w2 - g2 * scale
            state[:] = w1, w2
            return
        feature_indices = tuple(range(width))
        for row in rows:
            prediction = squared_norm = 0.0
            for j in feature_indices:
                prediction += row[j] * state[j]
            dloss = 2.0 * (prediction - row[width])
            for j in feature_indices:
                gradient = row[j] * dloss
                squared_norm += gradient * gradient
            scale = rate * (1.0 / sqrt(squared_norm + eps))
            for j in feature_indices:
                state[j] -= row[j] * dloss * scale


@dataclass(frozen=True)
class Adagrad(AdaptiveOptimizer):
    """SGD with a decaying per-feature learning rate (Duchi, Hazan and Singer, 2011).

    Per row and feature, ``h += g**2``, then ``w -= rate * g / sqrt(h + eps)``.
    """

    name: ClassVar[str] = "adagrad"

    rate: float = 0.1

    @property
    def has_memory(self) -> bool:
        return True

    def learn(
        self,
        rows: Iterable[Sequence],
        state: MutableSequence,
        sqrt: Callable = math.sqrt,
    ) -> None:
        rate = self.rate
        eps = self.eps
        width = len(state) // 2
        if width == 2:
            w1, w2, h1, h2 = state
            for x1, x2, y in rows:
                dloss = 2.0 * (x1 * w1 + x2 * w2 - y)
                g1, g2 = x1 * dloss, x2 * dloss
                h1, h2 = h1 + g1 * g1, h2 + g2 * g2
                w1 = w1 - rate * g1 / sqrt(h1 + eps)
                w2 = w2 - rate * g2 / sqrt(h2 + eps)
            state[:] = w1, w2, h1, h2
            return
        feature_indices = tuple(range(width))
        for row in rows:
            prediction = 0.0
            for j in feature_indices:
                prediction += row[j] * state[j]
            dloss = 2.0 * (prediction - row[width])
            for j in feature_indices:
                gradient = row[j] * dloss
                state[width + j] = sum_of_squares = (
                    state[width + j] + gradient * gradient
                )
                state[j] -= rate * gradient / sqrt(sum_of_squares + eps)


OPTIMIZERS = {
    cls.name: cls
    for cls in (Batch, BlockBatch, MiniBatch, Sgd, Momentum, Normalized, Adagrad)
}
