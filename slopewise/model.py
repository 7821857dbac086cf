"""Training results: the model and its per-step training history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from slopewise.errors import require_finite
from slopewise.frames import create_local_df
from slopewise.optimizers import Optimizer

WHOLE_TABLE_BLOCK_ID = -1
"""Sentinel block id for a step or count that covers all blocks."""

HISTORY_SCHEMA = (
    "optimizer string, step int, epoch int, block_id int, n_rows bigint, n_draws bigint, "
    "weights array<double>, state array<double>"
)


@dataclass(frozen=True)
class Model:
    """Model weights and the state needed to resume training.

    ``state`` is the optimizer state: a velocity, an accumulator or a carried-over mean. ``epochs``
    counts completed epochs; ``next_block`` is greater than zero if training stopped mid-epoch.
    """

    weights: Sequence[float]
    state: Sequence[float] = ()
    optimizer: str | None = None
    epochs: int = 0
    next_block: int = 0

    @property
    def vector(self) -> np.ndarray:
        """The weights concatenated with the optimizer state, as expected by the training plans."""
        return np.array([*self.weights, *self.state], dtype=float)


def initialize_model(
    initial_model: Model | None, optimizer: Optimizer, width: int
) -> Model:
    """Return a validated starting model for ``optimizer``, from ``initial_model`` or from zeros.

    If the initial model was trained by a different optimizer, only its weights are reused.
    """
    zeros = (0.0,) * width
    if initial_model is None:
        initial_model = Model(zeros)
    elif initial_model.optimizer not in (None, optimizer.name):
        initial_model = Model(initial_model.weights)
    state = (tuple(initial_model.state) or zeros) if optimizer.has_memory else ()
    model = Model(
        tuple(initial_model.weights),
        state,
        optimizer.name,
        initial_model.epochs,
        initial_model.next_block,
    )
    if (
        len(model.weights) != width
        or len(state) not in (0, width)
        or not np.isfinite(model.vector).all()
    ):
        raise ValueError(
            f"a starting model needs {width} finite weights, and a state of the same kind"
        )
    return model


class Step(NamedTuple):
    """One training step over a block or the whole table, with the resulting weights and state."""

    step: int
    epoch: int
    block_id: int
    n_rows: int
    n_draws: int
    weights: Sequence[float]
    state: Sequence[float]


def split_vector(
    vector: np.ndarray, width: int
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Split a training plan's vector into weights and optimizer state."""
    return tuple(vector[:width].tolist()), tuple(vector[width:].tolist())


@dataclass(frozen=True)
class Fit:
    """A completed training run over ``n_blocks`` blocks. Every step has finite weights."""

    spark: SparkSession
    optimizer: Optimizer
    n_blocks: int
    steps: Sequence[Step]

    def __post_init__(self) -> None:
        for step in self.steps:
            require_finite(
                step.weights,
                f"step {step.step} (epoch {step.epoch}) of {self.optimizer.name}",
            )

    @property
    def model(self) -> Model:
        """The model after the last step."""
        last = self.steps[-1]
        if last.block_id in (WHOLE_TABLE_BLOCK_ID, self.n_blocks - 1):
            return Model(last.weights, last.state, self.optimizer.name, last.epoch)
        return Model(
            last.weights,
            last.state,
            self.optimizer.name,
            last.epoch - 1,
            last.block_id + 1,
        )

    @property
    def n_rows(self) -> int:
        """The number of examples in the processed blocks, counting each block once."""
        return sum({step.block_id: step.n_rows for step in self.steps}.values())

    @property
    def history(self) -> DataFrame:
        """The training history as a DataFrame with ``HISTORY_SCHEMA``, one row per step."""
        return combine_histories([self])


def combine_histories(fits: Sequence[Fit]) -> DataFrame:
    """Combine the steps of several fits into one DataFrame with ``HISTORY_SCHEMA``."""
    rows = [(fit.optimizer.name, *step) for fit in fits for step in fit.steps]
    return create_local_df(fits[0].spark, rows, HISTORY_SCHEMA)
