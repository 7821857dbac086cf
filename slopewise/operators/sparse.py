"""Sparse linear models with one weight per category. They grow with the data and are never collected to the driver.

Rows are packed once into *shards* and weights into parameter partitions, or *homes* (see ``slopewise.plans.shards``).
In each epoch, a shard receives the weights it uses and returns one gradient sum per weight. A category therefore
shuffles at most one value per shard in each direction, regardless of its row count, and the rows are not reshuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import approx_count_distinct, col, count, expr, lit

from slopewise import files
from slopewise.errors import NoExamplesError, require_finite
from slopewise.frames import cached
from slopewise.optimizers import Adagrad
from slopewise.plans.batches import small_batches
from slopewise.plans.shards import (
    CATEGORY_DTYPE,
    HEADER,
    MESSAGE_SCHEMA,
    grid_partition,
    group_messages_by_receiver,
    build_message_batch,
    iter_records,
    build_shards_and_param_partitions,
    spread,
)
from slopewise.sinks.folders import checkpoint, scratch_folder
from slopewise.threads import run_concurrently

MODEL_SCHEMA = "home int, weights binary, squares binary, largest double"
SCORE_SCHEMA = (
    "kind_no int, feature_id bigint, n_rows bigint, weight double, mse double"
)


def fit_categories(
    rows: DataFrame, categories: Mapping[str, Column], label: Column, optimizer: Adagrad
) -> DataFrame:
    """Fit the finite ``label`` as a sum of weights, with one Adagrad step per epoch on the summed gradient.

    ``categories`` maps each categorical feature (``kind``) to an integer id column; null ids add no weight.
    Returns one row per ``kind`` and ``feature_id``, with ``n_rows``, ``weight`` and the final ``mse`` on its rows.
    Raises ``NoExamplesError`` if no row has a category, and ``DivergedError`` if a weight becomes non-finite.
    """
    spark = rows.sparkSession
    category_cols = [f"kind_{index}" for index in range(len(categories))]
    id_exprs = [
        column.cast("bigint").alias(name)
        for name, column in zip(category_cols, categories.values())
    ]
    with small_batches(spark), scratch_folder(spark) as temp_dir:
        # Materialize the input: grid partitioning scans it several times, and it may be expensive to recompute.
        rows = _stored(
            rows.select(label.cast("double").alias("label"), *id_exprs),
            f"{temp_dir}/rows",
        )
        n_rows, *cardinalities = rows.select(
            count("*"), *map(approx_count_distinct, category_cols)
        ).first()
        if not any(cardinalities):
            raise NoExamplesError()
        grid, n_shards = grid_partition(
            rows, n_rows, dict(zip(category_cols, cardinalities))
        )
        shards, param_partitions = build_shards_and_param_partitions(grid, n_shards)
        with cached(shards), cached(param_partitions):
            # Populate the caches to avoid a reshuffle: Spark only knows their partitioning once they are materialized.
            run_concurrently(spark, shards.count, param_partitions.count)
            zeros = "unhex(repeat('00', 8 * n_places))"
            model = param_partitions.selectExpr(
                "home", f"{zeros} AS weights", f"{zeros} AS squares"
            )
            for epoch in range(1, optimizer.epochs + 1):
                updated_df, observation = (
                    _apply_gradient_step(
                        _with_sums(model, param_partitions, shards, n_shards, [1]),
                        optimizer,
                    ),
                    Observation(),
                )
                model = _stored(
                    updated_df.observe(observation, expr("max(largest) AS weight")),
                    f"{temp_dir}/{epoch}",
                )
                require_finite(
                    observation.get["weight"],
                    f"epoch {epoch} of sparse {optimizer.name}",
                )
            scored_df = _with_sums(
                model, param_partitions, shards, n_shards, [0, 2]
            ).mapInArrow(_score, SCORE_SCHEMA)
            kind = lit(list(categories))[col("kind_no")].alias("kind")
            return checkpoint(
                scored_df.select(kind, "feature_id", "n_rows", "weight", "mse")
            )


def _with_sums(
    model: DataFrame,
    homes: DataFrame,
    shards: DataFrame,
    n_shards: int,
    powers: Sequence[int],
) -> DataFrame:
    """Join each parameter partition to its model state and an ``inbox`` of per-shard sums of ``error ** power``."""

    def send_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in iter_records(batches):
            weights = np.frombuffer(partition["weights"])
            weights_by_shard = (
                weights[np.frombuffer(indices, np.int32)]
                for indices in partition["places"]
            )
            yield build_message_batch(
                partition["home"], partition["shards"], weights_by_shard
            )

    def sum_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(iter_records(batches), key=itemgetter("shard")):
            header = next(chunks)
            if header["chunk"] == HEADER:
                yield _compute_partial_sums(header, chunks, powers)

    params_df = homes.join(spread(model, "home", n_shards).hint("shuffle_hash"), "home")
    messages_df = params_df.select("home", "shards", "places", "weights").mapInArrow(
        send_weights, MESSAGE_SCHEMA
    )
    join_condition = expr(f"shard = receiver AND chunk = {HEADER}")
    joined_df = shards.join(
        group_messages_by_receiver(messages_df, "receiver", n_shards).hint(
            "shuffle_hash"
        ),
        join_condition,
        "left",
    )
    partial_sums_df = joined_df.sortWithinPartitions("shard", "chunk").mapInArrow(
        sum_errors, MESSAGE_SCHEMA
    )
    return params_df.join(
        group_messages_by_receiver(partial_sums_df, "home", n_shards).hint(
            "shuffle_hash"
        ),
        "home",
    )


def _compute_partial_sums(
    header: Mapping[str, Any],
    chunks: Iterable[Mapping[str, Any]],
    powers: Sequence[int],
) -> pa.RecordBatch:
    """Stream a shard's chunks and return, for each weight received, the sums of ``error ** power`` over its rows."""
    senders, received_weights = zip(
        *(
            (message["sender"], np.frombuffer(message["content"]))
            for message in header["inbox"]
        )
    )
    slot_order = np.frombuffer(header["slots"], np.int32)
    slots_by_sender = np.split(
        slot_order, np.cumsum([len(values) for values in received_weights])[:-1]
    )
    weights = np.zeros(len(slot_order) + 1)
    sums = np.zeros((len(powers), len(slot_order) + 1))
    for slots, values in zip(slots_by_sender, received_weights):
        weights[slots] = values
    with np.errstate(all="ignore"):
        for chunk in chunks:
            labels = np.frombuffer(chunk["labels"])
            slots_by_kind = np.frombuffer(chunk["slots"], np.int32).reshape(
                -1, len(labels)
            )
            errors = sum(weights[slots] for slots in slots_by_kind) - labels
            for total, terms in zip(sums, (errors**power for power in powers)):
                for slots in slots_by_kind:
                    np.add.at(total, slots, terms)
    return build_message_batch(
        header["shard"], senders, (sums[:, slots] for slots in slots_by_sender)
    )


def _sum_partials(home: Mapping[str, Any], n_powers: int) -> np.ndarray:
    """Merge a parameter partition's partial sums into a matrix with one row per power and one column per weight."""
    totals = np.zeros((n_powers, home["n_places"]))
    for indices, message in zip(home["places"], home["inbox"], strict=True):
        totals[:, np.frombuffer(indices, np.int32)] += np.frombuffer(
            message["content"]
        ).reshape(n_powers, -1)
    return totals


def _apply_gradient_step(homes: DataFrame, optimizer: Adagrad) -> DataFrame:
    """Apply one Adagrad step and record each parameter partition's maximum absolute weight in ``largest``."""

    def update_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in iter_records(batches):
            with np.errstate(all="ignore"):
                gradients = 2 * _sum_partials(partition, 1)[0]
                grad_sq_sums = (
                    np.frombuffer(partition["squares"]) + gradients * gradients
                )
                weights = np.frombuffer(
                    partition["weights"]
                ) - optimizer.rate * gradients / np.sqrt(grad_sq_sums + optimizer.eps)
            updated_row = (
                np.int32(partition["home"]),
                weights.tobytes(),
                grad_sq_sums.tobytes(),
                np.abs(weights).max(),
            )
            yield pa.record_batch(
                [[value] for value in updated_row],
                names=["home", "weights", "squares", "largest"],
            )

    return homes.select(
        "home", "n_places", "places", "weights", "squares", "inbox"
    ).mapInArrow(update_weights, MODEL_SCHEMA)


def _score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partition in iter_records(batches):
        categories, weights = np.frombuffer(
            partition["categories"], CATEGORY_DTYPE
        ), np.frombuffer(partition["weights"])
        with np.errstate(all="ignore"):
            n_rows, squared_error = _sum_partials(partition, 2)
        scores = {
            "n_rows": n_rows.astype(np.int64),
            "weight": weights,
            "mse": squared_error / n_rows,
        }
        yield pa.record_batch(
            {name: categories[name].copy() for name in CATEGORY_DTYPE.names} | scores
        )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))
