"""Poisson bootstrap: sums over resamples with replacement, without materializing the resamples.

Each row is weighted by the number of times it is drawn. Duplicate rows are indistinguishable but must
be sampled independently, or one frequent example would skew the whole sample. Spark therefore counts
duplicates first, and ``c`` identical rows get one Poisson draw with ``c`` times the mean.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.expressions import MAX_UNROLLED_WIDTH
from slopewise.functions.poisson import UNIFORM_BITS, keyed_uniform, poisson_cdf_table
from slopewise.plans.moments import Moments
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import Reduction
from slopewise.sources.examples import EXAMPLE_COLUMNS, Examples

# The increment and the (shift, multiplier) steps of SplitMix64 (Steele, Lea and Flood, 2014).
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

WeightedSum = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""A function that computes a weighted sum from a matrix of examples and per-row frequency weights."""


class WeightedTotal(NamedTuple):
    """A weighted sum and its total weight."""

    count: int
    value: np.ndarray


@dataclass(frozen=True)
class Resamples:
    """Independent resamples, identified by ``numbers``, that draw each row ``draws_per_row`` times on average.

    A row's draw count depends only on the seed, the row's key and the resample ID.
    """

    draws_per_row: float
    seed: int
    numbers: range

    def totals(
        self, examples: Examples, shape: tuple[int, ...], sum_fn: WeightedSum
    ) -> dict[int, list[WeightedTotal]]:
        """Return each non-empty block's total over the original rows, followed by its total for each resample."""

        def compute_totals(rows: np.ndarray) -> list[np.ndarray]:
            values = np.asfortranarray(rows[:, :-2])
            counts = rows[:, -2]
            uniform = rows[:, -1]
            return [
                np.append(weights.sum(), sum_fn(values, weights))
                for weights in self._times(counts, uniform)
            ]

        key_cols = examples.key or ("block_id", *EXAMPLE_COLUMNS)
        distinct_df = _count_duplicates(examples).withColumn(
            "_uniform", keyed_uniform(self.seed, *key_cols)
        )
        partitions = PartitionedExamples.as_stored(
            examples.with_rows(distinct_df), ["block_id"], len(examples.blocks)
        )
        partitions = replace(
            partitions, columns=(*EXAMPLE_COLUMNS, "_copies", "_uniform")
        )
        records = partitions.collect(
            {
                "totals": Reduction(
                    (1 + len(self.numbers), 1 + math.prod(shape)), compute_totals
                )
            }
        )
        return {
            r["block_id"]: [
                WeightedTotal(int(t[0]), t[1:].reshape(shape)) for t in r["totals"]
            ]
            for r in records
        }

    def moments(self, examples: Examples) -> dict[tuple[int, int], Moments]:
        """Return the moments of every resample of every non-empty block, keyed by resample ID and block ID."""
        block_totals = self.totals(
            examples,
            (examples.width + 1,) * 2,
            lambda rows, weights: (rows.T * weights) @ rows,
        )
        return {
            (resample_id, block): Moments(
                original.count, resample.count, resample.value
            )
            for block, (original, *resamples) in block_totals.items()
            for resample_id, resample in zip(self.numbers, resamples)
        }

    def _times(self, counts: np.ndarray, uniform: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-row frequency weights for the original data, then for each resample."""
        yield counts
        seeds = (uniform * 2.0**UNIFORM_BITS).astype(np.uint64)
        groups = [
            (np.flatnonzero(counts == n), *poisson_cdf_table(n * self.draws_per_row))
            for n in np.unique(counts)
        ]
        for resample_id in self.numbers:
            variates = _nth_uniform(seeds, resample_id)
            draws = np.empty(len(counts))
            for indices, min_draws, cdf in groups:
                draws[indices] = min_draws + np.searchsorted(cdf, variates[indices])
            yield draws


def _nth_uniform(seeds: np.ndarray, n: int) -> np.ndarray:
    """Return the ``n``-th SplitMix64 output for each seed, as a uniform value between 0 and 1."""
    bits = seeds + np.uint64(n * SPLITMIX_INCREMENT % 2**64)
    for shift, multiplier in SPLITMIX_STEPS:
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return ((bits >> (64 - UNIFORM_BITS)) + 0.5) * 2.0**-UNIFORM_BITS


def _count_duplicates(examples: Examples) -> DataFrame:
    """Deduplicate the examples and record their occurrence counts in ``_copies``."""
    group_cols = list(
        dict.fromkeys(f"`{name}`" for name in ("block_id", *examples.key, "label"))
    )
    count_expr = F.count("*").alias("_copies")
    if examples.width > MAX_UNROLLED_WIDTH:
        return examples.rows.groupBy(*group_cols, "features").agg(count_expr)
    # Scalar grouping keys keep the aggregation in whole-stage codegen; an array key would not.
    feature_cols = [f"_x{j}" for j in range(examples.width)]
    return (
        examples.rows.selectExpr(
            *group_cols,
            *(f"get(features, {j}) AS {name}" for j, name in enumerate(feature_cols)),
        )
        .groupBy(*group_cols, *feature_cols)
        .agg(count_expr)
        .selectExpr(
            *group_cols, "_copies", f"array({', '.join(feature_cols)}) AS features"
        )
    )
