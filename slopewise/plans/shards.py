"""Partition categorical data to reduce shuffle traffic between the rows and the category weights.

Rows are split into *shards* on a grid over the two highest-cardinality ID columns, so that a category
in those columns occurs in only one grid row or column. Each category has a shard-local index (*slot*).
Its weight is assigned by hash to a parameter partition (*home*), where it has another index (*place*).
A shard sends each parameter partition the list of categories it needs once; later messages contain
only values in that order, without IDs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from slopewise.plans.layout import with_origin_salt
from slopewise.plans.runs import coalesce_batches
from slopewise.sinks.folders import checkpoint
from slopewise.sources.tables import with_file_positions

SHARD_IDS = 1 << 24
"""Target number of IDs per shard once all cores are in use. Larger shards let more rows share a slot."""

PARAM_PARTITIONS_PER_SHARD = 8
BATCHES_PER_CHUNK = 2

SAMPLE_ROWS = 200_000
"""Approximate number of rows sampled to determine the grid boundaries."""

HASH_MULTIPLIER = 0x9E3779B97F4A7C15

HEADER = -1
"""ID of the header chunk, which holds the shard's slots in message order instead of data rows."""

CATEGORY_DTYPE = np.dtype([("kind_no", np.int32), ("feature_id", np.int64)])
MESSAGE_SCHEMA = "receiver int, sender int, content binary"
PACKED_SCHEMA = (
    "shard int, chunk int, labels binary, slots binary, home int, categories binary"
)
PARAM_PARTITION_SCHEMA = "home int, n_places bigint, categories binary, shards array<bigint>, places array<binary>"


def grid_partition(
    rows: DataFrame, n_rows: int, cardinalities: Mapping[str, int]
) -> tuple[DataFrame, int]:
    """Return the ``rows`` of a Parquet table with one partition per shard, and the number of shards.

    ``cardinalities`` maps each ID column to its approximate distinct count. Boundaries are based on
    row counts, so a skewed category can span multiple shards.
    """
    n_shards = max(
        math.ceil(n_rows * len(cardinalities) / SHARD_IDS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    grid_cols = sorted(cardinalities, key=cardinalities.get, reverse=True)[:2]
    first_col = grid_cols[0]
    second_col = grid_cols[-1]
    # An ID in the first column has a slot in every shard of its stripe; an ID in the second has one in every stripe.
    shards_per_stripe = max(
        1,
        round(
            math.sqrt(n_shards * cardinalities[second_col] / cardinalities[first_col])
        ),
    )
    n_stripes = math.ceil(n_shards / shards_per_stripe)
    sample_df = rows.sample(min(1.0, SAMPLE_ROWS / n_rows), seed=0)
    bounds = sample_df.select(
        percentile_approx(first_col, [(i + 1) / n_stripes for i in range(n_stripes)])
    ).first()[0]
    stripe = when(col(first_col).isNull(), -1)
    for stripe_id, upper_bound in enumerate((bounds or [])[:-1]):
        stripe = stripe.when(col(first_col) <= upper_bound, stripe_id)
    salted_df = with_origin_salt(with_file_positions(rows)).select(
        *rows.columns, "_origin"
    )
    range_keys = stripe.otherwise(n_stripes - 1), second_col, first_col, "_origin"
    return (
        salted_df.repartitionByRange(n_stripes * shards_per_stripe, *range_keys).drop(
            "_origin"
        ),
        n_stripes * shards_per_stripe,
    )


def build_shards_and_param_partitions(
    grid_df: DataFrame, n_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Pack grid-partitioned label and ID columns into shards and parameter partitions, both distributed by ``spread``.

    The first result has one row per ``shard`` and ``chunk``, with the ``labels`` and the ``slots`` in
    column-major order. Slots start at 1, with 0 reserved for null IDs. The second has one row per
    parameter partition (``home``), with its ``categories``, the ``shards`` that request any of them,
    and the indices that each shard requests (``places``).
    """
    n_param_partitions = PARAM_PARTITIONS_PER_SHARD * n_shards
    # Slots depend on the input row order, so they must be materialized before they are read twice.
    packed_df = checkpoint(
        grid_df.mapInArrow(
            lambda batches: _pack_shard(batches, n_param_partitions), PACKED_SCHEMA
        )
    )
    shards_df = spread(
        packed_df.where("home IS NULL").drop("home", "categories"), "shard", n_shards
    )
    requests_df = packed_df.where("home IS NOT NULL").selectExpr(
        "home AS receiver", "shard AS sender", "categories AS content"
    )
    param_partitions_df = group_messages_by_receiver(
        requests_df, "home", n_shards
    ).mapInArrow(_assign_category_indices, PARAM_PARTITION_SCHEMA)
    return shards_df.sortWithinPartitions("shard", "chunk"), spread(
        param_partitions_df, "home", n_shards
    )


def spread(df: DataFrame, by: str, n_shards: int) -> DataFrame:
    """Assign shards or parameter partitions to tasks round-robin by ID. There are too few to hash evenly."""
    return df.repartitionById(n_shards, col(by))


def group_messages_by_receiver(
    messages_df: DataFrame, name: str, n_shards: int
) -> DataFrame:
    """Collect each receiver's messages into ``inbox``, sorted by sender.

    The receiver column is renamed to ``name`` and used as the partition key for ``spread``.
    """
    partitioned_df = spread(
        messages_df.withColumnRenamed("receiver", name), name, n_shards
    )
    return partitioned_df.groupBy(name).agg(
        expr("sort_array(collect_list(struct(sender, content))) AS inbox")
    )


def build_message_batch(
    sender: int, receivers: Sequence[int], payloads: Iterable[np.ndarray]
) -> pa.RecordBatch:
    """Build a record batch with one message per receiver."""
    addresses = {
        "receiver": np.array(receivers, np.int32),
        "sender": np.full(len(receivers), sender, np.int32),
    }
    return pa.record_batch(
        addresses | {"content": [payload.tobytes() for payload in payloads]}
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Lazily convert each row to a Python dict."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


class _CategoryIndexer:
    """Assigns shard-local indices (slots) to categories in order of first appearance."""

    def __init__(self) -> None:
        self.count = 0
        self._kinds: dict[int, tuple[pa.Array, np.ndarray]] = {}

    def of(self, kind: int, ids: pa.Array) -> np.ndarray:
        seen_ids, slots = self._kinds.get(kind, (ids[:0], np.zeros(1, np.int32)))
        encoded = pa.concat_arrays([seen_ids, ids]).dictionary_encode()
        n_new = len(encoded.dictionary) - len(seen_ids)
        slots = np.append(
            slots, np.arange(self.count + 1, self.count + n_new + 1, dtype=np.int32)
        )
        self._kinds[kind], self.count = (encoded.dictionary, slots), self.count + n_new
        return slots[encoded.indices[len(seen_ids) :].fill_null(-1).to_numpy() + 1]

    def categories(self) -> np.ndarray:
        """Return the categories in slot order, starting at slot 1."""
        categories = np.empty(self.count, CATEGORY_DTYPE)
        for kind, (ids, slots) in self._kinds.items():
            (
                categories["kind_no"][slots[1:] - 1],
                categories["feature_id"][slots[1:] - 1],
            ) = (kind, ids.to_numpy())
        return categories


def _pack_shard(
    batches: Iterable[pa.RecordBatch], n_param_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's chunks, then one row per parameter partition listing the categories requested from it."""
    shard_id = TaskContext.get().partitionId()
    indexer = _CategoryIndexer()
    types = dict.fromkeys(["shard", "chunk"], pa.int32()) | dict.fromkeys(
        ["labels", "slots"], pa.binary()
    )
    schema = pa.schema(types | {"home": pa.int32(), "categories": pa.binary()})

    def build_row(**values: int | bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"shard": shard_id} | values], schema)

    for chunk_id, batch in enumerate(coalesce_batches(batches, BATCHES_PER_CHUNK)):
        slots_by_kind = [
            indexer.of(kind, ids) for kind, ids in enumerate(batch.columns[1:])
        ]
        yield build_row(
            chunk=chunk_id,
            labels=batch["label"].to_numpy().tobytes(),
            slots=b"".join(slots_by_kind),
        )
    if not indexer.count:
        return
    categories = indexer.categories()
    partition_ids = (
        (categories["feature_id"].astype(np.uint64) * HASH_MULTIPLIER >> 32)
        % n_param_partitions
    ).astype(np.int32)
    order = np.argsort(partition_ids, kind="stable").astype(np.int32)
    yield build_row(chunk=HEADER, slots=(order + 1).tobytes())
    for indices in np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1):
        yield build_row(
            home=int(partition_ids[indices[0]]),
            categories=categories[indices].tobytes(),
        )


def _assign_category_indices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the categories requested from each parameter partition and assign each one an index."""
    for partition in iter_records(batches):
        requests = [
            np.frombuffer(message["content"], CATEGORY_DTYPE)
            for message in partition["inbox"]
        ]
        categories = np.concatenate(requests)
        ids, ranks = np.unique(categories["feature_id"], return_inverse=True)
        codes = categories["kind_no"].astype(np.int64) * len(ids) + ranks
        _, first_positions, indices = np.unique(
            codes, return_index=True, return_inverse=True
        )
        indices_by_shard = np.split(
            indices.astype(np.int32),
            np.cumsum([len(request) for request in requests])[:-1],
        )
        record = {
            "home": np.int32(partition["home"]),
            "n_places": len(first_positions),
            "categories": categories[first_positions].tobytes(),
            "shards": [message["sender"] for message in partition["inbox"]],
            "places": [shard_indices.tobytes() for shard_indices in indices_by_shard],
        }
        yield pa.record_batch({name: [value] for name, value in record.items()})
