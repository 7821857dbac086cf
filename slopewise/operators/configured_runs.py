"""Execute the training runs defined in a manually maintained settings table and record their results."""

from __future__ import annotations

import logging
import string

import numpy as np
from pyspark.sql import DataFrame, Row

from slopewise.errors import NoExamplesError
from slopewise.frames import create_local_df, pages
from slopewise.operators.training import Trainer
from slopewise.optimizers import Batch, BlockBatch, Momentum, Optimizer, Sgd
from slopewise.sinks import OutputFolder
from slopewise.sources.examples import Examples

log = logging.getLogger(__name__)

SUPPORTED_OPTIMIZERS = {cls.name: cls for cls in (Batch, BlockBatch, Sgd, Momentum)}
RESULT_SCHEMA = "run_id bigint, status string, weights array<double>, mse double"
RUNS_PER_PASS = 128

WEIGHT_LIMIT = 1e9
"""A run has diverged if any final weight exceeds this magnitude."""

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def parse_run(run: Row) -> Optimizer:
    """Build an optimizer from a row's ``optimizer``, ``learning_rate``, ``epochs`` and ``beta``.

    Name matching ignores case and surrounding spaces. Raises ``ValueError`` if the settings are invalid.
    """
    cls = SUPPORTED_OPTIMIZERS.get(
        (run.optimizer or "").strip(" ").translate(_ASCII_LOWER)
    )
    if cls is None:
        raise ValueError(
            f"the optimizer {run.optimizer!r} is not one of {', '.join(SUPPORTED_OPTIMIZERS)}"
        )
    settings = {"rate": run.learning_rate, "epochs": run.epochs} | (
        {"beta": run.beta} if cls is Momentum else {}
    )
    for name, value in settings.items():
        if value is None:
            raise ValueError(f"{name} is missing")
    return cls(**settings)


def run_configured(
    examples: Examples, settings: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Train the runs missing from the folder's ``runs`` table, upsert them by ``run_id`` and return the table.

    A run's ``status`` is ``invalid``, ``diverged`` or ``ok``; only ``ok`` runs have ``weights`` and
    ``mse``. Each page of runs shares one pass over the examples and is written before the next begins.
    """
    table = folder.table("runs", RESULT_SCHEMA)
    pending_df = (
        settings.join(table.read(), "run_id", "left_anti")
        if table.exists()
        else settings
    )
    moments = None
    for page in pages(pending_df, RUNS_PER_PASS):
        optimizers = {run.run_id: _try_parse_run(run) for run in page}
        trainer = Trainer(examples, moments)
        trainer.prepare(filter(None, optimizers.values()))
        moments = trainer.moments
        if not moments.total.n_rows:
            raise NoExamplesError()
        rows = [
            (run_id, *_execute_run(trainer, optimizer))
            for run_id, optimizer in optimizers.items()
        ]
        table.upsert(
            create_local_df(examples.spark, rows, RESULT_SCHEMA).coalesce(1), "run_id"
        )
    if moments is None and examples.rows.isEmpty():
        raise NoExamplesError()
    return table.read()


def _try_parse_run(run: Row) -> Optimizer | None:
    try:
        return parse_run(run)
    except ValueError as error:
        log.warning("run %s is invalid: %s", run.run_id, error)
        return None


def _execute_run(
    trainer: Trainer, optimizer: Optimizer | None
) -> tuple[str, np.ndarray | None, float | None]:
    if optimizer is None:
        return "invalid", None, None
    weights = trainer.final_weights(optimizer)
    if not (np.abs(weights) <= WEIGHT_LIMIT).all():
        return "diverged", None, None
    return "ok", weights, trainer.loss(weights)
