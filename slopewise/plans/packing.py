"""Pack sorted examples into a small number of binary rows for multi-pass processing.

A packed row holds consecutive ``examples`` from one group as raw doubles. Spark stores and transfers
them as a single value, and NumPy reads them without deserialization.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from slopewise.plans.batches import BATCH_BYTES
from slopewise.plans.layout import range_partition_and_sort
from slopewise.plans.runs import (
    Runs,
    coalesce_batches,
    run_lengths,
    stack_columns,
    split_batches,
    to_vectors,
)
from slopewise.plans.summaries import Summary
from slopewise.sources.examples import EXAMPLE_COLUMNS, Examples

SLICE_BYTES = 1 << 20
"""Bytes of packed examples to summarize at a time. Computing their maps uses about ten times as much memory."""


def pack(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pack each group of consecutive ``rows`` into one row of ``n_rows`` and ``examples``. Groups must be bounded."""
    schema = StructType([StructField(name, rows.schema[name].dataType) for name in by])
    schema = schema.add("n_rows", LongType()).add("examples", BinaryType())
    return rows.select(*by, *EXAMPLE_COLUMNS).mapInArrow(
        lambda batches: _pack_batches(batches, by), schema
    )


def sort_and_pack(
    examples: Examples, by: str, n_partitions: int, max_rows: int
) -> DataFrame:
    """Sort the examples on ``by`` and their key, then pack up to ``max_rows`` per row regardless of group size.

    Packed rows are ordered by ``part`` (partition ID) and ``place`` (index within the partition), both zero-based.
    """
    # The lower 33 bits of this ID are the row index within the partition.
    chunk_index_expr = (
        f"monotonically_increasing_id() % {1 << 33} div {max_rows} AS place"
    )
    sorted_df = range_partition_and_sort(
        examples.rows_to_spread, [by, *examples.key], n_partitions
    )
    indexed = sorted_df.selectExpr(
        f"`{by}`",
        *EXAMPLE_COLUMNS,
        "bigint(spark_partition_id()) AS part",
        chunk_index_expr,
    )
    return pack(indexed, [by, "part", "place"])


def unpack(examples: pa.Array, width: int) -> Runs:
    """Return a zero-copy view of the packed examples, with one run per packed value."""
    _, offset_buffer, data_buffer = examples.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(examples.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, offset_type, examples.offset + len(examples) + 1
    )[examples.offset :]
    values = np.frombuffer(
        memoryview(data_buffer).toreadonly()[offsets[0] : offsets[-1]]
    ).reshape(-1, width + 1)
    return Runs(values, np.diff(offsets).astype(np.int64) // (8 * (width + 1)))


def summarize_packed(summary: Summary, width: int) -> Column:
    """Return a column with the flattened summary of each row's packed ``examples``, computed in slices."""
    max_rows = max(1, max(SLICE_BYTES, 2 * summary.n_bytes) // (8 * (width + 1)))

    @arrow_udf("array<double>")
    def summarize(examples: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            return to_vectors(
                _summarize_in_slices(summary, unpack(examples, width), max_rows)
            )

    return summarize("examples")


def _summarize_in_slices(summary: Summary, runs: Runs, max_rows: int) -> np.ndarray:
    """Compute ``summary.of(runs)`` in slices of at most ``max_rows`` rows."""
    results = np.empty((len(runs), *summary.shape))
    for start in range(0, len(runs.values), max_rows):
        chunk = runs.values[start : start + max_rows]
        first = np.searchsorted(runs.starts, start, "right") - 1
        end = np.searchsorted(runs.starts, start + len(chunk))
        partials = summary.of(
            Runs(
                chunk,
                np.diff(
                    runs.starts[first + 1 : end] - start, prepend=0, append=len(chunk)
                ),
            )
        )
        if runs.starts[first] < start:
            partials[:1] = summary.combine(results[first : first + 1], partials[:1])
        results[first:end] = partials
    return results


def _pack_batches(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield packed rows. A group that spans batches accumulates in one buffer, which is emitted without copying."""
    pending_key, n_rows, buffer = None, 0, bytearray()
    for batch in coalesce_batches(split_batches(batches, BATCH_BYTES)):
        runs = Runs(stack_columns(batch, EXAMPLE_COLUMNS), run_lengths(batch, by))
        keys = batch.select(by).take(runs.starts)
        first_run = 0
        if n_rows and pending_key.equals(keys[:1]):
            buffer += runs[0].tobytes()
            n_rows, first_run = n_rows + runs.lengths[0], 1
        if first_run == len(runs):
            continue
        if n_rows:
            yield _build_packed_batch(pending_key, np.array([n_rows]), buffer)
        if first_run < len(runs) - 1:
            completed_values = runs.values[runs.starts[first_run] : runs.starts[-1]]
            yield _build_packed_batch(
                keys[first_run:-1],
                runs.lengths[first_run:-1],
                completed_values.tobytes(),
            )
        pending_key = keys[-1:]
        n_rows = runs.lengths[-1]
        buffer = bytearray(runs[-1].tobytes())
    if n_rows:
        yield _build_packed_batch(pending_key, np.array([n_rows]), buffer)


def _build_packed_batch(
    keys: pa.RecordBatch, lengths: np.ndarray, data: bytes | bytearray
) -> pa.RecordBatch:
    """Build one packed row per group from examples stored contiguously in ``data``."""
    offsets = pa.array(
        np.append(0, np.cumsum(lengths)) * (len(data) // lengths.sum()), pa.int32()
    )
    examples = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )
    return keys.append_column("n_rows", pa.array(lengths, pa.int64())).append_column(
        "examples", examples
    )
