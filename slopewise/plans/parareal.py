"""Distributed Adagrad using the Parareal method (Lions, Maday and Turinici, 2001).

The sorted rows are split into *segments*, identified by the ``stretch`` column. Each parallel pass
runs the exact optimizer on every segment from an estimate of its initial state. The estimates are then
corrected sequentially, each using the error in the previous one, and the pass repeats until they
converge. Every segment then starts where the previous one ended, so the result matches sequential
row-by-row training up to rounding error.

Convergence usually takes about a dozen passes, regardless of the number of rows or segments.
Termination is guaranteed because each pass makes one more segment exact. The method relies on Adagrad's
update being smooth in its state. A normalized step is discontinuous where the error changes sign, so
normalized descent must use the sequential ``relay`` plan.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from slopewise.frames import cached
from slopewise.optimizers import Adagrad
from slopewise.plans.layout import sort_tasks
from slopewise.plans.packing import sort_and_pack, unpack
from slopewise.plans.pieces import PackedPartitions, PartitionedExamples
from slopewise.plans.relay import BlockResult, learn_runs, train_segment
from slopewise.plans.runs import run_lengths, to_matrix, to_vectors
from slopewise.plans.summaries import Reduction
from slopewise.sources.examples import Examples
from slopewise.threads import run_concurrently

log = logging.getLogger(__name__)

GUESSED_WEIGHTS = 1 << 20
"""Limit on segments times features. With ``EPOCHS_PER_PASS``, this caps state estimates at about 50 MB per pass."""

STRETCHES_PER_TASK = 256
"""Segments per task: enough to amortize NumPy overhead when vectorizing over one row from each."""

EPOCHS_PER_PASS = 3
CHUNK_ROWS = 256
MANY_PASSES = 50

LANDMARKS = 128
"""Maximum number of landmark features in the curvature estimate. Affects only convergence speed."""

HEAD_ROWS = 1 << 16
"""Maximum rows in the sequential warm-up, which halves the pass count. Early states change too fast to estimate."""

TOLERANCE = 1e-14
"""Estimates have converged once they change by less than this times the square root of the step count."""


def run(
    examples: Examples, optimizer: Adagrad, start: np.ndarray, blocks: Sequence[int]
) -> list[BlockResult]:
    """Train on ``blocks``, which must be consecutive in epoch order."""
    chunks, results = _pack_chunks(examples), []
    with cached(chunks.rows), np.errstate(all="ignore"):
        segments = _Segments.of(examples, chunks)
        for block_batch in batched(blocks, EPOCHS_PER_PASS * len(examples.blocks)):
            results += segments.settle(
                optimizer, results[-1].state if results else start, block_batch
            )
    return results


def _pack_chunks(examples: Examples) -> PackedPartitions:
    """Sort and pack the examples into small chunks, keyed by segment ID (``stretch``) and chunk index (``piece``).

    A task reads the first chunk of all its segments, then the second, and so on. This lets it train
    them in lockstep with only one chunk of each in memory. Segments never cross a block boundary,
    and a segment ID modulo the block count gives its block ID.
    """
    n_tasks = sort_tasks(examples)
    n_blocks = len(examples.blocks)
    n_segments = min(STRETCHES_PER_TASK * n_tasks, GUESSED_WEIGHTS // examples.width)
    n_chunks = examples.screening.n_input // (n_segments * CHUNK_ROWS) + 1
    chunks = sort_and_pack(examples, "block_id", n_tasks, CHUNK_ROWS).selectExpr(
        f"(part * {n_segments} + place div {n_chunks}) * {n_blocks} + block_id AS stretch",
        f"place % {n_chunks} AS piece",
        "n_rows",
        "examples",
    )
    return PackedPartitions(
        chunks.sortWithinPartitions("piece"),
        examples.width,
        n_chunks,
        ("stretch",),
        n_segments,
    )


@dataclass(frozen=True, eq=False)
class _Segments:
    """The packed ``chunks`` and statistics of all segments.

    ``numbers``, ``sizes`` and ``squares`` hold each segment's ID, row count and per-feature sum of
    squares, in training order. ``curvature`` is the result of ``_estimate_curvature``.
    """

    chunks: PackedPartitions
    n_blocks: int
    numbers: np.ndarray
    sizes: np.ndarray
    squares: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, examples: Examples, chunks: PackedPartitions) -> _Segments:
        sum_of_squares = Reduction(
            (examples.width,), lambda rows: np.square(rows[:, :-1]).sum(axis=0)
        )
        records, curvature = run_concurrently(
            examples.spark,
            lambda: chunks.collect({"squares": sum_of_squares}),
            lambda: _estimate_curvature(examples),
        )
        ids, sizes = (
            np.array([record[name] for record in records], int)
            for name in ("stretch", "n_rows")
        )
        return cls(
            chunks,
            len(examples.blocks),
            ids,
            sizes,
            np.array([r["squares"] for r in records]),
            curvature,
        )

    def settle(
        self, optimizer: Adagrad, start: np.ndarray, blocks: Sequence[int]
    ) -> list[BlockResult]:
        """Run Parareal passes from state ``start`` until convergence and return the result for each block."""
        block_segments = [
            np.flatnonzero(self.numbers % self.n_blocks == block) for block in blocks
        ]
        segment_counts = [len(idx) for idx in block_segments]
        schedule = np.concatenate(block_segments)
        ends = np.cumsum(segment_counts)
        epochs = np.repeat(np.arange(len(blocks)) // self.n_blocks, segment_counts)
        first_block_segments = next(filter(len, block_segments), schedule)
        warmup_segments = first_block_segments[
            np.cumsum(self.sizes[first_block_segments]) <= HEAD_ROWS
        ]
        tolerance = TOLERANCE * math.sqrt(self.sizes[schedule].sum())

        # Track one state before each scheduled segment, plus the final state.
        states = np.tile(start, (len(schedule) + 1, 1))
        states[len(warmup_segments) :] = self._run_in_turn(
            optimizer, start, warmup_segments
        )
        for n_passes, n_exact in enumerate(range(len(warmup_segments), len(schedule))):
            if n_passes == MANY_PASSES:
                log.warning(
                    "%s is slow to settle; a lower rate, or averaging, needs fewer passes",
                    optimizer.name,
                )
            previous_states = states[n_exact:].copy()
            states[n_exact:] = self._improved(
                optimizer, previous_states, schedule[n_exact:], epochs[n_exact:]
            )
            if _has_converged(previous_states, states[n_exact:], tolerance):
                break
        return [
            BlockResult(int(self.sizes[idx].sum()), state)
            for idx, state in zip(block_segments, states[ends])
        ]

    def _run_in_turn(
        self, optimizer: Adagrad, start: np.ndarray, segment_indices: np.ndarray
    ) -> np.ndarray:
        """Train sequentially on a few short segments and return the exact final state."""
        if not len(segment_indices):
            return start
        chunks = self.chunks.rows.where(
            col("stretch").isin(self.numbers[segment_indices].tolist())
        ).selectExpr(
            "0 AS block_id",
            f"stretch * {self.chunks.n_pieces} + piece AS piece",
            "n_rows",
            "examples",
        )
        return train_segment(chunks.repartition(1), optimizer, start, [0])[0].state

    def _improved(
        self,
        optimizer: Adagrad,
        states: np.ndarray,
        schedule: np.ndarray,
        epochs: np.ndarray,
    ) -> np.ndarray:
        """Refine the state estimates for ``schedule`` with one pass. States after an overflowed segment are NaN."""
        # A poor estimate may have caused the overflow, so retry the segments that follow it.
        starts = np.where(np.isnan(states[:-1]), states[0], states[:-1])
        estimates = np.tile(states[0], (len(self.numbers), epochs[-1] + 1, 1))
        estimates[schedule, epochs] = starts
        ends = self._run_from(optimizer, estimates)[schedule, epochs]
        return np.vstack(
            [states[0], self._corrected(optimizer, starts, ends, schedule)]
        )

    def _corrected(
        self,
        optimizer: Adagrad,
        starts: np.ndarray,
        ends: np.ndarray,
        schedule: np.ndarray,
    ) -> np.ndarray:
        """Return corrected end states for the scheduled segments, which ran from ``starts`` to ``ends``.

        Accumulator increments are used unchanged. A change in a segment's initial weights is propagated
        by modeling the segment as an equivalent number of constant-rate, full-batch gradient descent steps.
        """
        (start_weights, start_accumulators), (end_weights, end_accumulators) = (
            np.hsplit(starts, 2),
            np.hsplit(ends, 2),
        )
        increments = np.where(
            np.isinf(start_accumulators), 0, end_accumulators - start_accumulators
        )
        accumulators = np.cumsum([start_accumulators[0], *increments], axis=0)
        denominators = np.sqrt(accumulators + optimizer.eps)
        rates = _zero_non_finite(
            2 * optimizer.rate / (denominators[:-1] + denominators[1:])
        )
        median_rates = np.median(rates, axis=0)
        mean_squares = _zero_non_finite(self.squares.sum(axis=0) / self.sizes.sum())
        step_counts = _zero_non_finite(
            _zero_non_finite(rates * self.squares[schedule]).sum(axis=1)
            / (median_rates @ mean_squares)
        )
        propagate = _build_coarse_propagator(median_rates, self.curvature, mean_squares)
        weights = [start_weights[0]]
        for n_steps, w_start, w_end in zip(step_counts, start_weights, end_weights):
            weights.append(w_end + propagate(weights[-1] - w_start, n_steps))
        valid_mask = np.logical_and.accumulate(
            np.isfinite(weights).all(axis=1, keepdims=True)
        )
        return np.where(valid_mask, np.hstack([weights, accumulators]), np.nan)[1:]

    def _run_from(self, optimizer: Adagrad, estimates: np.ndarray) -> np.ndarray:
        """Train all segments in parallel from each of their estimated start states and return the end states."""
        segment_ids, (_, n_estimates, state_size) = self.numbers, estimates.shape

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            states = estimates.copy()
            processed = np.zeros(len(segment_ids), bool)
            for batch in filter(len, batches):
                for row_indices in np.split(
                    np.arange(len(batch)), np.cumsum(run_lengths(batch, ["piece"]))[:-1]
                ):
                    segment_indices = np.searchsorted(
                        segment_ids, batch["stretch"].take(row_indices)
                    )
                    runs = unpack(
                        batch["examples"].take(np.repeat(row_indices, n_estimates)),
                        state_size // 2,
                    )
                    ends = learn_runs(
                        optimizer, runs, states[segment_indices].reshape(-1, state_size)
                    )
                    states[segment_indices], processed[segment_indices] = (
                        ends.reshape(-1, n_estimates, state_size),
                        True,
                    )
            if processed.any():
                yield pa.record_batch(
                    {
                        "place": np.flatnonzero(processed),
                        "states": to_vectors(states[processed]),
                    }
                )

        end_states = self.chunks.rows.mapInArrow(
            train_partition, "place bigint, states array<double>"
        ).toArrow()
        return to_matrix(
            end_states.sort_by("place")["states"].combine_chunks()
        ).reshape(estimates.shape)


def _estimate_curvature(examples: Examples) -> np.ndarray:
    """Return a thin matrix ``C`` where ``C @ C.T`` is the mean ``x @ x.T`` (a Nystrom approximation for wide data)."""
    landmarks = np.arange(0, examples.width, math.ceil(examples.width / LANDMARKS))
    products = Reduction(
        (examples.width, len(landmarks)),
        lambda rows: rows[:, :-1].T @ rows[:, landmarks],
    )
    total = PartitionedExamples.as_stored(examples).collect_whole(
        {"products": products}
    )
    if total is None:
        return np.zeros(products.shape)
    with np.errstate(all="ignore"):
        means = total["products"] / total["n_rows"]
        scales = np.sqrt(means[landmarks].diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(
            _zero_non_finite(means[landmarks] / np.outer(scales, scales))
        )
        return (
            _zero_non_finite(means / scales)
            @ (eigenvectors / np.sqrt(eigenvalues))[:, eigenvalues > 1e-12]
        )


def _build_coarse_propagator(
    rates: np.ndarray, curvature: np.ndarray, mean_squares: np.ndarray
) -> Callable:
    """Return a function that propagates a weight perturbation through ``n_steps`` steps at these learning rates."""
    scales = np.sqrt(2 * rates)[:, None]
    basis, sigma, _ = np.linalg.svd(
        _zero_non_finite(scales * curvature), full_matrices=False
    )
    # Leave a weight exactly unchanged if its feature is always zero or its learning rate has decayed to zero.
    basis *= (rates * mean_squares > 0)[:, None]
    to_basis = _zero_non_finite(basis / scales).T
    from_basis = scales * basis
    diag_decay = _zero_non_finite(
        2 * rates * np.maximum(mean_squares - np.square(curvature).sum(axis=1), 0)
    )

    def propagate(delta: np.ndarray, n_steps: float) -> np.ndarray:
        return np.exp(-n_steps * diag_decay) * (
            delta + from_basis @ (np.expm1(-n_steps * sigma**2) * (to_basis @ delta))
        )

    return propagate


def _zero_non_finite(values: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(values), values, 0.0)


def _has_converged(before: np.ndarray, after: np.ndarray, tolerance: float) -> bool:
    """Check convergence of each accumulator relative to itself, and of each weight relative to the largest weight."""
    weights, accumulators = np.hsplit(np.abs(_zero_non_finite(after)), 2)
    scales = np.hstack([np.full_like(weights, weights.max()), accumulators])
    return bool(
        np.isclose(after, before, rtol=0, atol=tolerance * scales, equal_nan=True).all()
    )
