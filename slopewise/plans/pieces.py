"""Tree aggregation of grouped examples, without requiring any group to fit in a single task.

Each task streams through its partition and computes one partial summary per group, recording the
partition ID in the ``piece`` column. A tree of shuffles then merges the partial summaries in
partition order. Sorted input is range-partitioned, so a skewed group with a third of the rows
simply spans a third of the partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from slopewise.plans.batches import BATCH_BYTES, small_batches
from slopewise.plans.layout import range_partition_and_sort, sort_tasks
from slopewise.plans.packing import summarize_packed
from slopewise.plans.runs import (
    Runs,
    coalesce_batches,
    reduce_runs,
    run_lengths,
    stack_columns,
    split_batches,
    to_matrix,
    to_vectors,
)
from slopewise.plans.summaries import Summary
from slopewise.sources.examples import EXAMPLE_COLUMNS, Examples

MERGE_BYTES = 64 << 20
"""Maximum bytes of partial summaries gathered for a single merge."""


@dataclass(frozen=True, eq=False)
class PartitionedExamples:
    """Examples with ``width`` features in at most ``n_pieces`` partitions, grouped on the ``by`` columns.

    Either each group's rows are contiguous, or up to ``n_mixed`` groups are interleaved in each partition.
    Summaries receive ``columns`` stacked into a matrix. If groups are interleaved and ``by`` is a single
    array column, a row belongs to every group in its array, but is sorted and sent to Python only once.
    """

    rows: DataFrame
    width: int
    n_pieces: int
    by: tuple[str, ...]
    n_mixed: int = 1
    columns: tuple[str, ...] = EXAMPLE_COLUMNS

    @classmethod
    def as_stored(
        cls, examples: Examples, by: Sequence[str] = (), n_groups: int = 1
    ) -> PartitionedExamples:
        """Partition a small number of groups, preserving read order. Only small files are coalesced."""
        n_partitions = sort_tasks(examples)
        return cls(
            examples.rows.coalesce(n_partitions),
            examples.width,
            n_partitions,
            tuple(by),
            n_groups,
        )

    @classmethod
    def by_key(
        cls, examples: Examples, by: Sequence[str] = (), n_groups: int = 1
    ) -> PartitionedExamples:
        """Partition a small number of groups, sorting rows by key."""
        if not examples.key:
            return cls.as_stored(examples, by, n_groups)
        n_partitions = sort_tasks(examples)
        sorted_df = range_partition_and_sort(
            examples.rows_to_spread, examples.key, n_partitions
        )
        return cls(sorted_df, examples.width, n_partitions, tuple(by), n_groups)

    @classmethod
    def by_group(cls, examples: Examples, by: Sequence[str]) -> PartitionedExamples:
        """Partition any number of groups, sorting rows by key within each group."""
        return cls.by_key(examples.ordered_by(*by), by)

    def summarize(
        self, summaries: Mapping[str, Summary], last: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per group with ``by``, the ``last`` columns from its final row, ``n_rows`` and the summaries.

        Each summary is a flattened ``array<double>`` column named after its key in ``summaries``.
        """
        merger = _SummaryMerger(self.by, tuple(last), dict(summaries))
        return _merge_adjacent_partials(
            self._thinned(merger, merger.fan_in), merger, "0L"
        ).drop("piece")

    def collect(self, summaries: Mapping[str, Summary]) -> list[dict[str, Any]]:
        """Collect per-group summaries to the driver in ascending ``by`` order. The group count must be bounded."""
        merger = _SummaryMerger(self.by, (), dict(summaries))
        max_partitions = max(1, MERGE_BYTES // (merger.n_bytes * self.n_mixed))
        with small_batches(self.rows.sparkSession):
            partials = self._thinned(merger, max_partitions).toArrow()
        if not partials.num_rows:
            return []
        sorted_partials = partials.sort_by(
            [(name, "ascending") for name in (*self.by, "piece")]
        )
        groups = merger.merged(pa.concat_batches(sorted_partials.to_batches()))
        columns = {name: groups[name].to_pylist() for name in (*self.by, "n_rows")}
        columns |= {name: merger.values(groups, name) for name in summaries}
        return [dict(zip(columns, record)) for record in zip(*columns.values())]

    def collect_whole(self, summaries: Mapping[str, Summary]) -> dict[str, Any] | None:
        """Return the single summary record for ungrouped examples, or None if the input is empty."""
        return next(iter(self.collect(summaries)), None)

    def _partials(self, merger: _SummaryMerger) -> DataFrame:
        """Compute one row of partial summaries per partition and group."""
        columns = self.columns
        interleaved = self.n_mixed > 1

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            resized = (
                merger.portions(batches)
                if interleaved
                else merger.few_groups_at_a_time(merger.portions(batches))
            )
            partials = (
                merger.summarized(batch, columns, partition_id, interleaved)
                for batch in resized
            )
            return (
                merger.merge_mixed(partials)
                if interleaved
                else merger.merge_consecutive(partials)
            )

        df = self.rows.select(*merger.labels, *columns)
        types = {name: df.schema[name].dataType for name in merger.labels}
        types = {
            name: dtype.elementType if isinstance(dtype, ArrayType) else dtype
            for name, dtype in types.items()
        }
        types |= dict.fromkeys(["piece", "n_rows"], LongType())
        types |= dict.fromkeys(merger.summaries, ArrayType(DoubleType()))
        return df.mapInArrow(
            summarize_partition,
            StructType([StructField(*field) for field in types.items()]),
        )

    def _thinned(self, merger: _SummaryMerger, max_partitions: int) -> DataFrame:
        """Merge adjacent partial summaries on the executors until at most ``max_partitions`` remain per group."""
        partials = self._partials(merger)
        n_partitions = self.n_pieces
        while n_partitions > max_partitions:
            partials = _merge_adjacent_partials(
                partials, merger, f"piece div {merger.fan_in}"
            )
            n_partitions = math.ceil(n_partitions / merger.fan_in)
        return partials


class PackedPartitions(PartitionedExamples):
    """Partitioned examples whose ``rows`` come from ``pack`` and need no further sorting."""

    def _partials(self, merger: _SummaryMerger) -> DataFrame:
        summaries = (
            summarize_packed(summary, self.width).alias(name)
            for name, summary in merger.summaries.items()
        )
        return self.rows.select(*self.by, "piece", "n_rows", *summaries)


def _merge_adjacent_partials(
    partials: DataFrame, merger: _SummaryMerger, parent_id_expr: str
) -> DataFrame:
    """Run one tree aggregation level, merging each group's partials that share a ``parent_id_expr`` value."""
    level_merger = replace(merger, by=(*merger.by, "piece"))
    return (
        partials.withColumns({"_place": col("piece"), "piece": expr(parent_id_expr)})
        .repartition(*level_merger.by)
        .sortWithinPartitions(*level_merger.by, "_place")
        .drop("_place")
        .mapInArrow(level_merger.merge_consecutive, partials.schema)
    )


@dataclass(frozen=True)
class _SummaryMerger:
    """Task-level aggregator that reduces batches of examples to one summary per group."""

    by: tuple[str, ...]
    last: tuple[str, ...]
    summaries: Mapping[str, Summary]

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.by, *self.last)

    @property
    def n_bytes(self) -> int:
        """The size in bytes of one group's row count and summaries."""
        return 8 + sum(summary.n_bytes for summary in self.summaries.values())

    @property
    def fan_in(self) -> int:
        return max(2, MERGE_BYTES // self.n_bytes)

    def values(self, partials: pa.RecordBatch, name: str) -> np.ndarray:
        return to_matrix(partials[name]).reshape(-1, *self.summaries[name].shape)

    def group_order(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the indices that sort ``batch`` by group. The sort is stable, preserving order within each group."""
        return pc.sort_indices(
            batch, [(name, "ascending") for name in self.by]
        ).to_numpy()

    def portions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Resize batches to a few megabytes, or more if needed to amortize the cost of merging a summary."""
        return coalesce_batches(
            split_batches(batches, BATCH_BYTES), max(1, 2 * self.n_bytes // BATCH_BYTES)
        )

    def few_groups_at_a_time(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Limit the groups per batch so that many small groups with large summaries do not exhaust memory."""
        for batch in batches:
            lengths = run_lengths(batch, self.by)
            split_offsets = (np.cumsum(lengths) - lengths)[:: self.fan_in // 2].tolist()
            yield from (
                batch[start:end]
                for start, end in pairwise([*split_offsets, len(batch)])
            )

    def summarized(
        self,
        batch: pa.RecordBatch,
        columns: Sequence[str],
        piece: int,
        interleaved: bool,
    ) -> pa.RecordBatch:
        """Aggregate a batch of examples into one row of partial summaries per group."""
        labels, values = batch.select(self.labels), stack_columns(batch, columns)
        if self.by and pa.types.is_nested(labels[0].type):
            exploded_keys = pa.record_batch([labels[0].flatten()], names=self.by)
            order = self.group_order(exploded_keys)
            labels, values = (
                exploded_keys.take(order),
                values[pc.list_parent_indices(labels[0]).to_numpy()[order]],
            )
        elif interleaved:
            order = self.group_order(labels)
            labels, values = labels.take(order), values[order]
        runs = Runs(values, run_lengths(labels, self.by))
        partials = {
            name: labels[name].take(runs.starts + runs.lengths - 1)
            for name in self.labels
        }
        partials |= {"piece": np.full(len(runs), piece), "n_rows": runs.lengths}
        with np.errstate(all="ignore"):
            partials |= {
                name: to_vectors(summary.of(runs))
                for name, summary in self.summaries.items()
            }
        return pa.record_batch(partials)

    def merged(self, partials: pa.RecordBatch) -> pa.RecordBatch:
        """Merge consecutive partial summaries with the same group key into one row."""
        lengths = run_lengths(partials, self.by)
        ends = np.cumsum(lengths)
        merged_columns = {}
        for name in partials.column_names:
            if name in self.summaries:
                with np.errstate(all="ignore"):
                    values = reduce_runs(
                        self.values(partials, name),
                        lengths,
                        self.summaries[name].combine,
                    )
                merged_columns[name] = to_vectors(values)
            elif name == "n_rows":
                merged_columns[name] = np.add.reduceat(
                    partials[name].to_numpy(), ends - lengths
                )
            else:
                merged_columns[name] = partials[name].take(ends - 1)
        return pa.record_batch(merged_columns)

    def merge_consecutive(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a stream of partial summaries with contiguous groups, buffering only the current group."""
        pending = []
        for batch in split_batches(batches, BATCH_BYTES):
            groups = self.merged(
                pa.concat_batches(
                    [*(partial.cast(batch.schema) for partial in pending), batch]
                )
            )
            if len(groups) > 1:
                yield groups[:-1]
            pending = [groups[-1:]]
        yield from pending

    def merge_mixed(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a stream of partial summaries with a small number of interleaved groups."""
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            pending = [self.merged(combined.take(self.group_order(combined)))]
        yield from pending
