"""Moments: summed cross products of the features and label.

Moments are sufficient statistics for the mean gradient and the loss at *any* weights, so a single
scan covers every epoch of any mean-gradient optimizer.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from slopewise.errors import NoExamplesError
from slopewise.optimizers import MeanGradientOptimizer
from slopewise.plans import affine
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import LossFactor, cross_products, squared_error
from slopewise.sources.examples import Examples

MAX_NATIVE_WIDTH = 4
"""Maximum feature count at which a native Spark aggregation is faster than a matrix product."""

TRUSTED_SHARE = 1e-6
"""Minimum ratio of the loss to the magnitude of its terms. Below this, cancellation loses too much precision."""


@dataclass(frozen=True, eq=False)
class Moments:
    """``products[i, j]`` is the sum of ``z_i * z_j`` over ``n_draws`` samples from ``n_rows`` rows ``z = (x, y)``."""

    n_rows: int
    n_draws: int
    products: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        return cls(0, 0, np.zeros((width + 1, width + 1)))

    def __add__(self, other: Moments) -> Moments:
        with np.errstate(all="ignore"):
            products = self.products + other.products
        return Moments(
            self.n_rows + other.n_rows, self.n_draws + other.n_draws, products
        )

    @property
    def width(self) -> int:
        return len(self.products) - 1

    @cached_property
    def gradient_map(self) -> np.ndarray:
        """The affine map from weights to the mean gradient. Its linear part is the Hessian of the loss."""
        return (
            self.products[:-1]
            * np.append(np.ones(self.width), -1.0)
            * (2 / max(self.n_draws, 1))
        )

    def step_map(self, optimizer: MeanGradientOptimizer) -> np.ndarray:
        """Return the affine map for one ``optimizer`` step on these rows. With no samples, the step is a no-op."""
        width = self.width
        with np.errstate(all="ignore"):
            if not optimizer.has_memory:
                return affine.identity(width) - optimizer.rate * self.gradient_map
            memory_term = np.eye(width) / max(self.n_draws, 1)
            mean_gradient = np.hstack(
                [self.gradient_map[:, :-1], memory_term, self.gradient_map[:, -1:]]
            )
            return np.vstack(
                [
                    affine.identity(2 * width)[:width] - optimizer.rate * mean_gradient,
                    mean_gradient,
                ]
            )

    def mse(self, weights: Sequence[float]) -> float:
        """Return the mean squared error, accurate to about 1e-15 times the mean squared label."""
        augmented_weights = np.append(weights, -1.0)
        with np.errstate(all="ignore"):
            return (
                abs(float(augmented_weights @ self.products @ augmented_weights))
                / self.n_draws
            )

    def resolves(self, weights: Sequence[float]) -> bool:
        """Return whether ``mse`` also has a small relative error at these weights."""
        with np.errstate(all="ignore"):
            magnitude = np.square(
                np.abs(np.append(weights, 1.0)) @ np.sqrt(self.products.diagonal())
            )
        return (
            math.isinf(magnitude)
            or self.mse(weights) * self.n_draws >= TRUSTED_SHARE * magnitude
        )


def aggregate_moments(examples: Examples, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the upper triangle of ``products`` per group with a native Spark aggregation.

    Best suited to short feature vectors. Also supports streaming DataFrames.
    """
    width = examples.width
    value_exprs = [f"get(features, {j}) AS z{j}" for j in range(width)] + [
        f"label AS z{width}"
    ]
    products_sql = ", ".join(
        f"sum(z{i} * z{j})" for i, j in zip(*np.triu_indices(width + 1))
    )
    grouped = examples.rows.selectExpr(*by, *value_exprs).groupBy(*by)
    return grouped.agg(
        expr("count(*) AS n_rows"), expr(f"array({products_sql}) AS products")
    )


def moments_from_row(row: Row, width: int) -> Moments:
    """Convert one output row of ``aggregate_moments`` to ``Moments``."""
    if not row.n_rows:
        return Moments.empty(width)
    products = np.empty((width + 1, width + 1))
    upper_indices = np.triu_indices(width + 1)
    products[upper_indices] = products.T[upper_indices] = row.products
    return Moments(row.n_rows, row.n_rows, products)


class GroupMoments:
    """Per-group moments for a bounded number of groups, such as blocks or days."""

    def __init__(
        self, examples: Examples, by: str, groups: Mapping[Hashable, Moments]
    ) -> None:
        self.groups = dict(sorted(groups.items()))
        self._examples = examples
        self._by = by
        self._factors: dict[Hashable, np.ndarray] = {}

    @classmethod
    def scan(cls, examples: Examples, by: str, n_groups: int) -> GroupMoments:
        """Compute moments for roughly ``n_groups`` groups of column ``by`` in one scan, shuffling only partial sums."""
        if examples.width <= MAX_NATIVE_WIDTH:
            moment_rows = aggregate_moments(examples, [by]).collect()
            return cls(
                examples,
                by,
                {row[by]: moments_from_row(row, examples.width) for row in moment_rows},
            )
        partitions = PartitionedExamples.as_stored(examples, [by], n_groups)
        return cls.of_records(
            examples,
            by,
            partitions.collect({"products": cross_products(examples.width)}),
        )

    @classmethod
    def scan_with_factors(
        cls, examples: Examples, by: str, n_groups: int
    ) -> GroupMoments:
        """Compute moments and ``loss_factors`` together. Slower than ``scan``, but avoids a second scan."""
        summaries = {
            "products": cross_products(examples.width),
            "factor": LossFactor(examples.width),
        }
        records = PartitionedExamples.as_stored(examples, [by], n_groups).collect(
            summaries
        )
        group_moments = cls.of_records(examples, by, records)
        group_moments._factors = {record[by]: record["factor"] for record in records}
        return group_moments

    @classmethod
    def of_records(
        cls, examples: Examples, by: str, records: Iterable[Mapping]
    ) -> GroupMoments:
        """Build from collected records that include a ``cross_products`` summary named ``products``."""
        groups = {
            r[by]: Moments(r["n_rows"], r["n_rows"], r["products"]) for r in records
        }
        return cls(examples, by, groups)

    def __getitem__(self, group: Hashable) -> Moments:
        return self.groups.get(group) or Moments.empty(self._examples.width)

    @cached_property
    def total(self) -> Moments:
        """The combined moments of all groups."""
        return sum(self.groups.values(), Moments.empty(self._examples.width))

    @property
    def loss_factors(self) -> Mapping[Hashable, np.ndarray]:
        """Each group's ``LossFactor``."""
        if self.groups and not self._factors:
            self._factors = self.scan_with_factors(
                self._examples, self._by, len(self.groups)
            ).loss_factors
        return self._factors

    @property
    def total_factor(self) -> np.ndarray:
        """The combined ``LossFactor`` of all groups."""
        return reduce(
            LossFactor(self._examples.width).combine, self.loss_factors.values()
        )

    def mse(
        self, weights: Sequence[float], groups: Iterable[Hashable] | None = None
    ) -> float:
        """Return the mean squared error over ``groups``, or over all groups by default.

        Near a perfect fit the moments suffer catastrophic cancellation, so this falls back to the
        loss factors, which may require an extra scan.
        """
        selected_groups = [
            group
            for group in (self.groups if groups is None else groups)
            if group in self.groups
        ]
        if not selected_groups:
            raise NoExamplesError()
        first, *rest = (self.groups[group] for group in selected_groups)
        moments = self.total if groups is None else sum(rest, first)
        if not np.isfinite(weights).all() or moments.resolves(weights):
            return moments.mse(weights)
        factors = np.stack([self.loss_factors[group] for group in selected_groups])
        return float(squared_error(factors, np.asarray(weights)).sum()) / moments.n_rows
