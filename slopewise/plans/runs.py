"""Helpers for processing an Arrow batch within a task, as a matrix of examples split into runs of consecutive rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LANE_ROWS = 32
"""Maximum rows per lane. Long runs are split into lanes so that NumPy can vectorize across them."""

MIN_BATCH_BYTES = 1 << 21


@dataclass(frozen=True, eq=False)
class Runs:
    """A matrix of examples split into runs of consecutive rows.

    Each row of ``values`` holds the features followed by the label. Run ``i`` has ``lengths[i]`` rows.
    """

    values: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, run: int) -> np.ndarray:
        return self.values[self.starts[run] : self.starts[run] + self.lengths[run]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(self.values, self.starts[1:]))

    @property
    def width(self) -> int:
        return self.values.shape[1] - 1

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    @cached_property
    def longest_first(self) -> np.ndarray:
        """Run indices sorted by descending length."""
        return np.argsort(-self.lengths, kind="stable")

    @cached_property
    def lanes(self) -> tuple[Runs, np.ndarray]:
        """The runs split into lanes of at most ``LANE_ROWS`` rows, and the number of lanes per run."""
        counts = -(-self.lengths // LANE_ROWS)
        lengths = np.full(counts.sum(), LANE_ROWS)
        lengths[np.cumsum(counts) - 1] = self.lengths - (counts - 1) * LANE_ROWS
        return Runs(self.values, lengths), counts

    def abreast(self, min_runs: int = 1) -> Iterator[np.ndarray]:
        """Iterate over the runs in lockstep, one row at a time, while at least ``min_runs`` have rows left.

        Each step yields a matrix with one column per active run, ordered by ``longest_first``, so the
        active runs are always the leading columns.
        """
        if len(self) < min_runs:
            return
        starts = self.starts[self.longest_first]
        lengths = self.lengths[self.longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[min_runs - 1]))
        for position, n_runs in enumerate(active_counts):
            yield np.ascontiguousarray(
                self.values.take(starts[:n_runs] + position, axis=0).T
            )


def reduce_runs(
    items: np.ndarray, lengths: np.ndarray, combine: Callable
) -> np.ndarray:
    """Reduce each run of ``items`` to one item with an order-preserving tree reduction, vectorized across runs."""
    while len(items) > len(lengths):
        position = np.arange(len(items)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        left_indices = np.flatnonzero(position % 2 == 0)
        has_right = (
            position[left_indices] + 1 < np.repeat(lengths, lengths)[left_indices]
        )
        reduced = items[left_indices]
        reduced[has_right] = combine(
            reduced[has_right], items[left_indices[has_right] + 1]
        )
        items, lengths = reduced, (lengths + 1) // 2
    return items


def run_lengths(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    """Return the length of each run of consecutive rows with equal values in the columns ``by``."""
    ends = [pc.run_end_encode(batch[name]).run_ends.to_numpy() for name in by]
    return np.diff(np.unique(np.concatenate([[0, len(batch)], *ends])))


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of scalars or equal-length vectors to a matrix with one row per value."""
    values = column.flatten() if pa.types.is_nested(column.type) else column
    return values.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_vectors(arrays: np.ndarray) -> pa.Array:
    """Build an Arrow list array by flattening each ``arrays[i]`` into a vector."""
    offsets = np.arange(len(arrays) + 1, dtype=np.int32) * arrays[0].size
    return pa.ListArray.from_arrays(offsets, arrays.ravel())


def stack_columns(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given scalar and vector columns into one matrix."""
    return np.hstack([to_matrix(batch[name]) for name in columns], dtype=float)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], factor: int = 1
) -> Iterator[pa.RecordBatch]:
    """Concatenate non-empty batches until they reach ``factor * MIN_BATCH_BYTES``, to amortize NumPy overhead."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= factor * MIN_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of at least ``2 * n_bytes`` into zero-copy slices of about ``n_bytes``, dropping empty batches."""
    for batch in filter(len, batches):
        n_rows = -(-len(batch) // max(1, batch.nbytes // n_bytes))
        yield from (
            batch[start : start + n_rows] for start in range(0, len(batch), n_rows)
        )
