"""Sequential training for optimizers whose updates cannot be composed in advance.

An adaptive update depends on the current weights, so each model must process its rows in order.
Spark sorts the rows and splits them into *segments* of bounded size; a task trains on one segment
and passes the state to the next. Memory per task is bounded and an executor failure loses only one
segment, but training time grows with a model's row count. Separate models are trained in parallel.
"""

from __future__ import annotations

import logging
import math
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import groupby, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, row_number

from slopewise import files
from slopewise.frames import cached
from slopewise.functions import vec_literal
from slopewise.optimizers import PerRowOptimizer
from slopewise.plans.joins import lookup_join, split_by_size
from slopewise.plans.layout import sort_tasks
from slopewise.plans.packing import pack, sort_and_pack, unpack
from slopewise.plans.pieces import PackedPartitions
from slopewise.plans.runs import Runs, to_matrix, to_vectors
from slopewise.plans.summaries import UpdateMap, is_composable
from slopewise.sinks.folders import checkpoint, scratch_folder
from slopewise.sources.examples import Examples

log = logging.getLogger(__name__)

SHORT_VALUES = 1 << 20
"""Maximum number of values in a model's examples for sorting and training in a single task."""

LEG_VALUES = 1 << 21
"""Target number of values per segment, large enough to amortize the overhead of a Spark job."""

SLOW_ROWS = 100_000_000
"""Row count above which an epoch takes minutes, regardless of cluster size."""

MIN_VECTORIZED_RUNS = 24
"""With fewer models than this in a task, plain floats are faster than NumPy arrays."""


class BlockResult(NamedTuple):
    """A block's row count and the optimizer state after training on it."""

    n_rows: int
    state: np.ndarray


@dataclass(frozen=True, eq=False)
class SequentialBlockTrainer:
    """Trains one model sequentially on blocks of packed examples.

    ``legs_of`` maps each block to its segments, each made of ``leg_pieces`` consecutive packed partitions.
    If the partitions are ``stored``, other optimizers can reuse them without sorting again.
    """

    pieces: PackedPartitions
    legs_of: Mapping[int, Sequence[int]]
    leg_pieces: int = 1
    stored: bool = False

    def run(
        self, rule: PerRowOptimizer, start: np.ndarray, blocks: Sequence[int]
    ) -> list[BlockResult]:
        """Train on the given blocks in order and return the result after each one."""
        schedule = (
            (segment, step)
            for step, block in enumerate(blocks)
            for segment in self.legs_of.get(block, ())
        )
        state, n_rows, step_states = start, Counter(), {}
        for segment, entries in groupby(schedule, key=lambda entry: entry[0]):
            steps = [step for _, step in entries]
            segment_df = self.pieces.rows.where(
                f"piece div {self.leg_pieces} = {segment}"
            )
            for step, result in zip(
                steps,
                train_segment(
                    segment_df, rule, state, [blocks[step] for step in steps]
                ),
            ):
                n_rows[step] += result.n_rows
                step_states[step] = state = result.state
        state = start
        return [
            BlockResult(n_rows[step], state := step_states.get(step, state))
            for step in range(len(blocks))
        ]


def train_segment(
    leg: DataFrame, rule: PerRowOptimizer, start: np.ndarray, blocks: Sequence[int]
) -> list[BlockResult]:
    """Train on the given blocks' rows within one bounded-size segment, using a single task."""
    width = len(start) // (1 + rule.has_memory)

    def train_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_by_block = defaultdict(list)
        for batch in filter(len, batches):
            parts = batch.select(["block_id", "piece", "n_rows"]).to_pylist()
            for part, examples in zip(
                parts, unpack(batch["examples"], width), strict=True
            ):
                parts_by_block[part["block_id"]].append(part | {"examples": examples})
        state, results = start.tolist(), []
        for block in blocks:
            for part in sorted(parts_by_block[block], key=itemgetter("piece")):
                rule.learn(_as_tuples(part["examples"], width), state)
            results.append(
                {
                    "n_rows": sum(part["n_rows"] for part in parts_by_block[block]),
                    "state": list(state),
                }
            )
        yield pa.RecordBatch.from_pylist(results)

    result_rows = (
        leg.coalesce(1)
        .mapInArrow(train_blocks, "n_rows bigint, state array<double>")
        .collect()
    )
    return [BlockResult(n_rows, np.array(state)) for n_rows, state in result_rows]


@contextmanager
def block_relay(examples: Examples) -> Iterator[SequentialBlockTrainer]:
    """Sort and pack ``examples`` once, in parallel, and yield a trainer that is reusable within the context."""
    if examples.screening.n_input * (examples.width + 1) <= SHORT_VALUES:
        packed_df = sort_and_pack(
            examples, "block_id", 1, SHORT_VALUES
        ).withColumnRenamed("part", "piece")
        yield SequentialBlockTrainer(
            PackedPartitions(packed_df, examples.width, 1, ("block_id",)),
            dict.fromkeys(examples.blocks, (0,)),
        )
    else:
        with scratch_folder(examples.spark) as folder:
            yield _build_stored_trainer(examples, folder)


def _build_stored_trainer(examples: Examples, folder: str) -> SequentialBlockTrainer:
    if examples.screening.n_input > SLOW_ROWS:
        log.warning(
            "%d rows will be taken in turn; fit_averaged would use all executors",
            examples.screening.n_input,
        )
    n_parts = sort_tasks(examples)
    stored_df = _pack_and_store_segments(examples, "block_id", n_parts, folder)
    spans = (
        stored_df.groupBy("block_id", "part")
        .agg(F.min("place"), F.max("place").alias("last"))
        .collect()
    )
    stride = max((span.last + 1 for span in spans), default=1)
    numbered_df = stored_df.selectExpr("*", f"part * {stride} + place AS piece")
    # Each core sorts one partition, so on a medium-sized table a segment spans several partitions.
    parts_per_segment = math.ceil(
        _rows_per_segment(examples) * n_parts / examples.screening.n_input
    )
    segments_by_block = defaultdict(set)
    for block, part, first, last in spans:
        segments_by_block[block].update(
            (part * stride + i) // parts_per_segment for i in range(first, last + 1)
        )
    partitions = PackedPartitions(
        numbered_df, examples.width, n_parts * stride, ("block_id",)
    )
    return SequentialBlockTrainer(
        partitions,
        {block: sorted(segments) for block, segments in segments_by_block.items()},
        parts_per_segment,
        stored=True,
    )


class TrainingSpec(NamedTuple):
    """An optimizer to run for its configured epochs, and the initial state for every group."""

    rule: PerRowOptimizer
    start: np.ndarray


@dataclass(frozen=True, eq=False)
class SequentialGroupTrainer:
    """Trains one model per value of the column ``by`` on packed examples.

    ``short`` holds the groups that fit in one packed row. ``long`` holds the rest, with each group's segments
    numbered from 0 in the ``piece`` column. Each round trains the next segment of all these groups in parallel.
    """

    by: str
    width: int
    short: DataFrame
    long: PackedPartitions | None = None

    def where(self, condition: Column) -> SequentialGroupTrainer:
        """Return a trainer for only the groups that match a condition on ``by``."""
        long = self.long and replace(self.long, rows=self.long.rows.where(condition))
        return replace(
            self,
            short=self.short.where(condition),
            long=long if long and not long.rows.isEmpty() else None,
        )

    def run(self, specs: Mapping[str, TrainingSpec]) -> DataFrame:
        """Train and return one row per group with ``by``, ``n_rows`` and a final state column named after each spec."""
        initial_states = {name: vec_literal(spec.start) for name, spec in specs.items()}
        results = {
            name: self._after(rule, initial_states[name], rule.epochs)
            for name, (rule, _) in specs.items()
        }
        short_results_df = self.short.withColumns(results).select(
            self.by, "n_rows", *results
        )
        if self.long is None:
            return short_results_df
        states_df = self.long.summarize({}).withColumns(initial_states)
        n_epochs = max(rule.epochs for rule, _ in specs.values())
        with scratch_folder(states_df.sparkSession) as folder:
            for epoch, segment in product(range(n_epochs), range(self.long.n_pieces)):
                active = {
                    name: rule
                    for name, (rule, _) in specs.items()
                    if epoch < rule.epochs
                }
                segments_df = self.long.rows.where(f"piece = {segment}").select(
                    self.by, "examples"
                )
                # Segments are few but expensive to process, so they must be distributed by a shuffle, never broadcast.
                joined_df = states_df.hint("merge").join(segments_df, self.by, "left")
                updated_df = joined_df.withColumns(
                    {
                        name: self._after(rule, col(name))
                        for name, rule in active.items()
                    }
                )
                states_df = _stored(
                    updated_df.drop("examples"), f"{folder}/{epoch}-{segment}", []
                )
            return short_results_df.unionByName(checkpoint(states_df))

    def _after(self, rule: PerRowOptimizer, state: Column, epochs: int = 1) -> Column:
        """Return the state after training on each row's packed ``examples``, unchanged where these are null."""
        width = self.width

        @arrow_udf("array<double>")
        def update_states(examples: pa.Array, states: pa.Array) -> pa.Array:
            states = to_matrix(states).copy()
            not_null = np.asarray(examples.is_valid())
            if not_null.any():
                states[not_null] = learn_runs(
                    rule, unpack(examples.drop_null(), width), states[not_null], epochs
                )
            return to_vectors(states)

        return update_states("examples", state)


@contextmanager
def group_relay(
    examples: Examples, by: str, reused: bool = False
) -> Iterator[SequentialGroupTrainer]:
    """Pack ``examples`` by the non-null column ``by`` and yield a trainer, caching the small groups if ``reused``.

    Results of ``run`` remain valid after the context exits.
    """
    max_rows = max(1, SHORT_VALUES // (examples.width + 1))
    df, long = examples.rows, None
    with ExitStack() as stack:
        if examples.screening.n_input > max_rows:
            groups = split_by_size(examples.rows_to_spread, by, max_rows)
            if groups.large is not None:
                folder = stack.enter_context(scratch_folder(examples.spark))
                n_parts = min(
                    sort_tasks(examples),
                    math.ceil(groups.n_large_rows / _rows_per_segment(examples)),
                )
                df, long = groups.small, _store_by_segment_number(
                    examples.with_rows(groups.large), by, n_parts, folder
                )
        partitioned_df = df.repartition(sort_tasks(examples), by)
        short_df = pack(
            partitioned_df.sortWithinPartitions(by, *map(asc_nulls_last, examples.key)),
            [by],
        )
        if reused:
            stack.enter_context(cached(short_df))
        yield SequentialGroupTrainer(by, examples.width, short_df, long)


def _store_by_segment_number(
    examples: Examples, by: str, n_parts: int, folder: str
) -> PackedPartitions:
    """Number each group's segments from 0 and write them partitioned by that number, for partition pruning."""
    # Range boundaries are sampled, so the segments must be materialized before they are read twice.
    segments_df = _pack_and_store_segments(examples, by, n_parts, f"{folder}/legs")
    join_keys = [by, "part", "place"]
    segment_number = (
        row_number().over(Window.partitionBy(by).orderBy("part", "place")) - 1
    )
    lookup_df = segments_df.select(
        *join_keys, segment_number.cast("bigint").alias("piece")
    )
    n_segments, n_rounds = lookup_df.selectExpr("count(*)", "max(piece) + 1").first()
    numbered_df = lookup_join(
        segments_df, lookup_df, join_keys, "inner", n_segments, len(lookup_df.columns)
    )
    return PackedPartitions(
        _stored(numbered_df, f"{folder}/waves", ["piece"]),
        examples.width,
        n_rounds,
        (by,),
    )


def _rows_per_segment(examples: Examples) -> int:
    return max(1, LEG_VALUES // (examples.width + 1))


def _pack_and_store_segments(
    examples: Examples, by: str, n_parts: int, folder: str
) -> DataFrame:
    return _stored(
        sort_and_pack(examples, by, n_parts, _rows_per_segment(examples)),
        folder,
        ["part", "place"],
    )


def _stored(packed_df: DataFrame, folder: str, partition_cols: list[str]) -> DataFrame:
    # Raw doubles barely compress, and they are read back on the one path that cannot be parallelized.
    writer = packed_df.write.option("parquet.enable.dictionary", False)
    writer.parquet(folder, partitionBy=partition_cols or None, compression="none")
    return packed_df.sparkSession.read.schema(packed_df.schema).parquet(
        files.escape_glob(folder)
    )


def _as_tuples(examples: bytes | np.ndarray, width: int) -> Iterator[tuple[float, ...]]:
    return struct.iter_unpack(f"{width + 1}d", examples)


def learn_runs(
    rule: PerRowOptimizer, runs: Runs, states: np.ndarray, epochs: int = 1
) -> np.ndarray:
    """Return each run's state after ``epochs`` passes over its rows."""
    if is_composable(rule, runs.width):
        update_map = UpdateMap.for_rule(rule, runs.width)
        with np.errstate(all="ignore"):
            return update_map.advance(update_map.of(runs), states, epochs)
    for _ in range(epochs):
        states = _train_row_by_row(rule, runs, states)
    return states


def _train_row_by_row(
    rule: PerRowOptimizer, runs: Runs, states: np.ndarray
) -> np.ndarray:
    """Train one epoch, vectorizing across runs while enough remain, then finishing the longest individually."""
    state_columns = states[runs.longest_first].T.copy()
    n_done = 0
    with np.errstate(all="ignore"):
        for rows in runs.abreast(MIN_VECTORIZED_RUNS):
            rule.learn([list(rows)], state_columns[:, : rows.shape[1]], np.sqrt)
            n_done += 1
        states = state_columns.T[np.argsort(runs.longest_first)]
        for run in np.flatnonzero(runs.lengths > n_done):
            state = states[run].tolist()
            rule.learn(_as_tuples(runs[run][n_done:], runs.width), state)
            states[run] = state
    return states
