"""Resume training from saved state: after an interruption, from existing models, or in daily increments."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, time, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from slopewise.errors import DivergedError, NoExamplesError, require_finite
from slopewise.frames import create_local_df, pages
from slopewise.functions import all_finite, utc_day
from slopewise.model import HISTORY_SCHEMA, Model
from slopewise.operators.source_models import build_momentum_state
from slopewise.operators.training import Trainer
from slopewise.optimizers import Batch, Momentum, Optimizer
from slopewise.plans import affine
from slopewise.plans.moments import GroupMoments
from slopewise.plans.runs import to_matrix, to_vectors
from slopewise.sinks import OutputFolder, VersionedTable
from slopewise.sources.examples import Examples

log = logging.getLogger(__name__)

DAILY_SCHEMA = "load_day date, n_rows bigint, mse_before double, mse_after double, weights array<double>"

STATES_PER_PASS = 256

TYPICAL_DAYS = 366
"""Expected number of days per call. Exceeding it uses more memory but does not affect correctness."""


def fit_restartable(
    examples: Examples,
    optimizer: Optimizer,
    folder: OutputFolder,
    stop_after: int | None = None,
) -> DataFrame:
    """Run one training attempt, up to step ``stop_after`` or to completion, and return the history so far.

    Attempts share only the folder's ``history`` table. Its last row holds the weights, state
    and position, so they are committed atomically with the history. Each row records the
    ``attempt`` that added it. Once training is complete, further calls add no rows.
    """
    table = folder.table("history", f"{HISTORY_SCHEMA}, attempt int")
    steps_per_epoch = 1 if isinstance(optimizer, Batch) else examples.n_blocks
    end_step = optimizer.epochs * steps_per_epoch
    if stop_after is not None:
        end_step = min(end_step, stop_after)
    initial_model = None
    attempt = 1
    latest_row = _get_latest_row(table, "step")
    if latest_row is not None:
        if latest_row.optimizer != optimizer.name:
            raise ValueError(
                f"{table.path} holds a fit by {latest_row.optimizer}, not by {optimizer.name}"
            )
        if latest_row.step >= end_step:
            return table.read()
        initial_model = Model(
            latest_row.weights,
            latest_row.state,
            latest_row.optimizer,
            *divmod(latest_row.step, steps_per_epoch),
        )
        attempt = latest_row.attempt + 1
    steps_df = (
        Trainer(examples)
        .fit(optimizer, initial_model, end_step)
        .history.withColumn("attempt", lit(attempt))
    )
    table.replace(table.read().unionByName(steps_df).coalesce(1))
    return table.read()


def resume_from_states(
    examples: Examples, rule: Momentum, states: DataFrame, key: str
) -> DataFrame:
    """Resume training from each saved state independently, on the same examples.

    ``states`` has a ``key``, valid ``weights`` and a ``velocity``, which defaults to zeros if
    invalid. Returns ``weights`` and ``velocity`` per state, ``epoch`` and ``block_id``. The examples
    are read once to build per-block update maps, which tasks then apply to any number of states.
    """
    trainer = Trainer(examples)
    key_type = states.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, epoch int, block_id int, weights array<double>, velocity array<double>"
    strategy = (
        _broadcast_update_maps
        if trainer.has_room_for(rule)
        else _broadcast_state_batches
    )
    trained_df = strategy(
        trainer,
        rule,
        states.select(key, build_momentum_state(examples.width).alias("state")),
        schema,
    )
    diverged_row = trained_df.where(~all_finite("weights")).first()
    if diverged_row is not None:
        raise DivergedError(
            f"the weights of {key} {diverged_row[key]} are not finite after block {diverged_row.block_id} "
            f"of epoch {diverged_row.epoch}"
        )
    return trained_df


def _broadcast_update_maps(
    trainer: Trainer, rule: Momentum, states: DataFrame, schema: str
) -> DataFrame:
    """Train by sending the update maps to each partition of ``states``. Used when the maps are small."""
    effects = trainer.epoch_effects(rule)
    key = states.columns[0]
    if not any(effect.n_rows for effect in effects.values()):
        raise NoExamplesError()
    width = trainer.examples.width
    n_epochs = rule.epochs
    update_maps = {b: effect.map for b, effect in effects.items()}

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            state = to_matrix(batch["state"])
            for epoch in range(1, n_epochs + 1):
                for block_id, update_map in update_maps.items():
                    state = affine.apply(update_map, state)
                    position_cols = [
                        np.full(len(batch), value, dtype=np.int32)
                        for value in (epoch, block_id)
                    ]
                    columns = [
                        batch[key],
                        *position_cols,
                        to_vectors(state[:, :width]),
                        to_vectors(state[:, width:]),
                    ]
                    yield pa.record_batch(
                        columns, names=[key, "epoch", "block_id", "weights", "velocity"]
                    )

    return states.mapInArrow(train_partition, schema)


def _broadcast_state_batches(
    trainer: Trainer, rule: Momentum, states: DataFrame, schema: str
) -> DataFrame:
    """Train by sending batches of states to the tasks holding the update maps. Used when the maps are large."""
    chain = trainer.chain(rule)
    width = trainer.examples.width
    trained_df = create_local_df(states.sparkSession, [], schema)
    if chain.links.isEmpty():
        raise NoExamplesError()
    weights_and_velocity = [F.slice("state", start, width) for start in (1, width + 1)]
    for batch in pages(states, STATES_PER_PASS):
        keys, initial_states = zip(*batch)
        steps_df = chain.visits(np.array(initial_states), range(1, rule.epochs + 1))
        key = lit(list(keys))[col("start")]
        trained_df = trained_df.union(
            steps_df.select(
                key, "epoch", col("block_id").cast("int"), *weights_and_velocity
            )
        )
    return trained_df


def fit_daily(
    examples: Examples,
    rule: Batch,
    folder: OutputFolder,
    timestamp_col: str = "loaded_at",
) -> DataFrame:
    """Train one model incrementally, for ``rule.epochs`` epochs per UTC day, and return its full daily history.

    The folder's ``daily_models`` table stores each day's ``weights`` and its loss before and after training.
    Only days after the last saved day are processed, so call this once a day is complete. Late-arriving
    examples for the last saved day are skipped, and their count is logged as a warning.
    """
    if rule.carry:
        raise ValueError(
            "only weights pass from one day to the next, so the rule cannot carry a mean"
        )
    table = folder.table("daily_models", DAILY_SCHEMA)
    latest_row = _get_latest_row(table, "load_day")
    weights = np.zeros(examples.width)
    if latest_row is not None:
        cutoff = datetime.combine(latest_row.load_day + timedelta(days=1), time(), UTC)
        on_last_day = (col(timestamp_col) >= cutoff - timedelta(days=1)) & (
            col(timestamp_col) < cutoff
        )
        if (n_late := examples.rows.where(on_last_day).count() - latest_row.n_rows) > 0:
            log.warning(
                "%d examples of %s came after its model was saved and are not learned",
                n_late,
                latest_row.load_day,
            )
        examples = examples.where(col(timestamp_col) >= cutoff)
        weights = np.array(latest_row.weights)
    daily_moments = GroupMoments.scan(
        examples.with_column("load_day", utc_day(timestamp_col)),
        "load_day",
        TYPICAL_DAYS,
    )
    if latest_row is None and not daily_moments.groups:
        raise NoExamplesError()
    rows = []
    for day, moments in daily_moments.groups.items():
        mse_before = daily_moments.mse(weights, [day])
        weights = affine.apply_repeatedly(moments.step_map(rule), weights, rule.epochs)
        require_finite(weights, f"the examples of {day}")
        rows.append(
            (
                day,
                moments.n_rows,
                mse_before,
                daily_moments.mse(weights, [day]),
                weights,
            )
        )
    if rows:
        table.replace(
            table.read()
            .unionByName(create_local_df(examples.spark, rows, DAILY_SCHEMA))
            .coalesce(1)
        )
    return table.read()


def _get_latest_row(table: VersionedTable, order_col: str) -> Row | None:
    return table.read().orderBy(desc(order_col)).first() if table.exists() else None
