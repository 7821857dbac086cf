"""Affine maps for any number of blocks, stored on the executors.

The maps are range-partitioned and sorted by block ID. Each task composes the maps in its partition. The driver
uses these few results to compute each partition's input state per epoch, and all partitions then run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id

from slopewise.model import WHOLE_TABLE_BLOCK_ID
from slopewise.optimizers import Batch, BlockBatch, LinearOptimizer
from slopewise.plans import affine
from slopewise.plans.layout import get_max_partitions
from slopewise.plans.moments import Moments
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.runs import reduce_runs, to_matrix, to_vectors
from slopewise.plans.summaries import UpdateMap, cross_products
from slopewise.sinks.folders import checkpoint
from slopewise.sources.examples import Examples

PARTITION_MAP_BYTES = 1 << 27
"""Maximum total size of the composed maps (one per partition), which caps the partition count."""


@dataclass(frozen=True, eq=False)
class AffineMapChain:
    """Maps for states of length ``size``. ``links`` holds the ``map`` of each non-empty block, range-partitioned."""

    links: DataFrame
    size: int

    @classmethod
    def of(
        cls, examples: Examples, optimizer: Batch | BlockBatch | LinearOptimizer
    ) -> AffineMapChain:
        """Build the chain of step maps for one epoch of the optimizer, in a single parallel pass."""
        size = examples.width * (1 + optimizer.has_memory)
        n_partitions = max(
            1,
            min(
                get_max_partitions(examples.spark),
                PARTITION_MAP_BYTES // (8 * size * (size + 1)),
            ),
        )
        # Checkpoint first: range partitioning reads the maps an extra time to sample the boundaries.
        maps_df = checkpoint(_compute_block_maps(examples, optimizer))
        sorted_df = maps_df.repartitionByRange(
            n_partitions, "block_id"
        ).sortWithinPartitions("block_id")
        return cls(checkpoint(sorted_df.withColumn("part", spark_partition_id())), size)

    def where(self, condition: Column | str) -> AffineMapChain:
        """Return a chain containing only the blocks that match the condition."""
        return replace(self, links=self.links.where(condition))

    @property
    def epoch_map(self) -> np.ndarray:
        """The composed map for one pass over all blocks."""
        return (
            reduce(affine.compose, self._part_maps.values())
            if self._part_maps
            else affine.identity(self.size)
        )

    def visits(self, initial_states: np.ndarray, epochs: Sequence[int]) -> DataFrame:
        """Return ``n_rows`` and the updated ``state`` per ``start`` (initial state index), ``epoch`` and ``block_id``."""
        size = self.size
        input_states = {}
        states = initial_states
        for _ in epochs:
            for partition_id, partition_map in self._part_maps.items():
                input_states.setdefault(partition_id, []).append(states)
                states = affine.apply(partition_map, states)
        index_columns = {
            "epoch": np.repeat(epochs, len(initial_states)),
            "start": np.tile(np.arange(len(initial_states)), len(epochs)),
        }

        def apply_block_maps(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            state = None
            for batch in filter(len, batches):
                state = (
                    np.concatenate(input_states[batch["part"][0].as_py()])
                    if state is None
                    else state
                )
                output_states = np.concatenate(
                    [
                        state := affine.apply(block_map, state)
                        for block_map in _extract_maps(batch, size)
                    ]
                )
                columns = {
                    name: np.tile(values, len(batch)).astype(np.int32)
                    for name, values in index_columns.items()
                }
                columns |= {
                    name: np.repeat(batch[name], len(state))
                    for name in ("block_id", "n_rows")
                }
                yield pa.record_batch(columns | {"state": to_vectors(output_states)})

        return self.links.mapInArrow(
            apply_block_maps,
            "epoch int, start int, block_id bigint, n_rows bigint, state array<double>",
        )

    @cached_property
    def _part_maps(self) -> dict[int, np.ndarray]:
        size = self.size

        def compose_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = np.empty((0, size, size + 1))
            partition_id = None
            for batch in filter(len, batches):
                maps = np.concatenate([acc, _extract_maps(batch, size)])
                partition_id = batch["part"][:1]
                acc = reduce_runs(maps, np.array([len(maps)]), affine.compose)
            if partition_id is not None:
                yield pa.record_batch({"part": partition_id, "map": to_vectors(acc)})

        composed = (
            self.links.mapInArrow(compose_partition, "part int, map array<double>")
            .toArrow()
            .sort_by("part")
        )
        batches = filter(len, composed.to_batches())
        return {
            partition_id: partition_map
            for batch in batches
            for partition_id, partition_map in zip(
                batch["part"].to_pylist(), _extract_maps(batch, size)
            )
        }


def _extract_maps(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return to_matrix(batch["map"]).reshape(-1, size, size + 1)


def _compute_block_maps(
    examples: Examples, optimizer: Batch | BlockBatch | LinearOptimizer
) -> DataFrame:
    width = examples.width
    block_columns = [col("block_id").cast("bigint"), "n_rows"]
    if isinstance(optimizer, Batch):
        partitions = PartitionedExamples.as_stored(
            examples.with_blocks(lit(WHOLE_TABLE_BLOCK_ID), None), ["block_id"]
        )
    else:
        partitions = PartitionedExamples.by_group(examples, ["block_id"])
    if isinstance(optimizer, LinearOptimizer):
        return partitions.summarize(
            {"map": UpdateMap.for_rule(optimizer, width)}
        ).select(*block_columns, "map")

    @arrow_udf("array<double>")
    def compute_step_maps(row_counts: pa.Array, products: pa.Array) -> pa.Array:
        blocks = zip(
            row_counts.to_pylist(),
            to_matrix(products).reshape(-1, width + 1, width + 1),
        )
        return to_vectors(
            np.stack(
                [
                    Moments(n_rows, n_rows, sums).step_map(optimizer)
                    for n_rows, sums in blocks
                ]
            )
        )

    moments_df = partitions.summarize({"products": cross_products(width)})
    return moments_df.select(
        *block_columns, compute_step_maps("n_rows", "products").alias("map")
    )
