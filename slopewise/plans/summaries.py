"""Mergeable summaries of runs of examples.

A summary has a fixed size, and the summaries of two adjacent runs can be merged into one. This
allows a group of any size to be split across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from slopewise.optimizers import LinearOptimizer, Momentum, Optimizer
from slopewise.plans import affine
from slopewise.plans.runs import Runs, reduce_runs

LANE_WIDTH = 16
"""Up to this many features, vectorizing across short lanes is faster than matrix products on whole runs."""

MATRIX_WIDTH = 1024
"""Above this many features, even a single matrix summary is too large to transfer."""


def fits_in_matrix(width: int) -> bool:
    """Return whether ``width`` features are few enough to summarize with moments and update maps."""
    return width <= MATRIX_WIDTH


def is_composable(optimizer: Optimizer, width: int) -> bool:
    """Return whether the optimizer's per-row updates on ``width`` features can be composed into an ``UpdateMap``."""
    return isinstance(optimizer, LinearOptimizer) and fits_in_matrix(width)


class Summary:
    """Base class for aggregations that reduce a run of examples to an array of fixed ``shape``."""

    shape: tuple[int, ...]

    @property
    def n_bytes(self) -> int:
        return 8 * math.prod(self.shape)

    def of(self, runs: Runs) -> np.ndarray:
        """Compute one summary per run, stacked along the first axis."""
        raise NotImplementedError

    def combine(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Merge summaries pairwise, where each run in ``first`` precedes the corresponding run in ``second``."""
        raise NotImplementedError


@dataclass(frozen=True)
class Reduction(Summary):
    """A summary that applies ``measure`` to each run and combines results with ``merge`` (addition by default)."""

    shape: tuple[int, ...]
    measure: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add

    def of(self, runs: Runs) -> np.ndarray:
        return np.array([self.measure(run) for run in runs], dtype=float).reshape(
            len(runs), *self.shape
        )

    def combine(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.merge(first, second)


def cross_products(width: int) -> Reduction:
    """Return a reduction that computes the Gram matrix of the features and the label."""
    return Reduction((width + 1, width + 1), lambda rows: rows.T @ rows)


@dataclass(frozen=True)
class LossFactor(Summary):
    """A small square matrix that gives the same squared error as the run for any weights.

    It is the R factor of a QR decomposition. Unlike the Gram matrix, it stays accurate near a perfect fit.
    """

    width: int

    @property
    def shape(self) -> tuple[int, ...]:
        return self.width + 1, self.width + 1

    def of(self, runs: Runs) -> np.ndarray:
        signs = np.append(np.ones(self.width), -1.0)
        if self.width > LANE_WIDTH or len(runs) == 1:
            return np.stack([_qr_r_factor(run) for run in runs]) * signs
        lanes, counts = runs.lanes
        padded = np.zeros((len(lanes), lanes.lengths.max(), self.width + 1))
        padded[np.arange(padded.shape[1]) < lanes.lengths[:, None]] = lanes.values
        return reduce_runs(_qr_r_factor(padded), counts, self.combine) * signs

    def combine(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return _qr_r_factor(np.concatenate([first, second], axis=-2))


def squared_error(factors: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Compute the sum of squared errors from each loss factor at the given state."""
    with np.errstate(all="ignore"):
        return np.square(affine.apply(factors, states)).sum(axis=-1)


@dataclass(frozen=True)
class UpdateMap(Summary):
    """The affine map that applies all of a run's per-row updates to a state.

    If ``scored``, a loss factor is stacked below the map. It summarizes each row's error just before
    that row's update, as a function of the state at the start of the run.
    """

    width: int
    rate: float
    beta: float | None = None
    scored: bool = False

    @classmethod
    def for_rule(
        cls, optimizer: LinearOptimizer, width: int, scored: bool = False
    ) -> UpdateMap:
        return cls(
            width,
            optimizer.rate,
            optimizer.beta if isinstance(optimizer, Momentum) else None,
            scored,
        )

    @property
    def size(self) -> int:
        """The length of the state vector."""
        return self.width if self.beta is None else 2 * self.width

    @property
    def shape(self) -> tuple[int, ...]:
        return (2 * self.size + 1 if self.scored else self.size), self.size + 1

    def split(self, summaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split summaries into affine maps and loss factors. The factors are empty unless ``scored``."""
        return summaries[..., : self.size, :], summaries[..., self.size :, :]

    def of(self, runs: Runs) -> np.ndarray:
        if self.width > LANE_WIDTH:
            return np.stack(
                [
                    self._joined(*affine.compute_panel_map(run, self.rate, self.beta))
                    for run in runs
                ]
            )
        lanes, counts = runs.lanes
        return reduce_runs(
            self._joined(*affine.compute_lane_maps(lanes, self.rate, self.beta)),
            counts,
            self.combine,
        )

    def combine(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        first_maps, first_errors = self.split(first)
        maps, second_errors = self.split(affine.compose(first_maps, second))
        return self._joined(
            maps, np.concatenate([first_errors, second_errors], axis=-2)
        )

    def advance(
        self, summaries: np.ndarray, states: np.ndarray, epochs: int
    ) -> np.ndarray:
        """Return the states after ``epochs`` passes over their runs, with NaN where values overflow.

        If ``scored``, each state has an extra element that accumulates the squared errors.
        """
        (maps, factors), (initial, errors) = self.split(summaries), np.hsplit(
            states, [self.size]
        )
        current = initial
        with np.errstate(all="ignore"):
            for _ in range(epochs):
                current, errors = (
                    affine.apply(maps, current),
                    errors + squared_error(factors, current)[:, None],
                )
            # The map includes the learning rate, so it can stay finite even when the gradients overflow.
            overflowed = np.isinf((current - initial) / self.rate)
        return np.hstack([np.where(overflowed, np.nan, current), errors])

    def _joined(self, maps: np.ndarray, errors: np.ndarray) -> np.ndarray:
        return (
            np.concatenate([maps, _qr_r_factor(errors)], axis=-2)
            if self.scored
            else maps
        )


def _qr_r_factor(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of each matrix's QR decomposition, zero-padded to be square."""
    factor = np.linalg.qr(rows, mode="r")
    padded = np.zeros((*rows.shape[:-2], rows.shape[-1], rows.shape[-1]))
    padded[..., : factor.shape[-2], :] = factor
    return padded
