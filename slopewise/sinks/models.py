"""Persistence for models and training histories in an output folder."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from slopewise.frames import create_local_df
from slopewise.model import Fit, Model, combine_histories
from slopewise.sinks.folders import OutputFolder
from slopewise.threads import run_concurrently

MODEL_SCHEMA = (
    "optimizer string, epochs int, next_block int, weights array<double>, state array<double>, "
    "settings string"
)


def save_models(
    folder: OutputFolder, models: Sequence[tuple[Model, Mapping[str, object]]]
) -> None:
    """Write the ``models`` table with one row per model, including its training settings as JSON."""
    rows = [
        (
            model.optimizer,
            model.epochs,
            model.next_block,
            model.weights,
            model.state,
            json.dumps(settings),
        )
        for model, settings in models
    ]
    folder.table("models").replace(
        create_local_df(folder.spark, rows, MODEL_SCHEMA).coalesce(1)
    )


def save_fits(folder: OutputFolder, fits: Sequence[Fit]) -> None:
    """Write the ``history`` and ``models`` tables for completed fits."""
    run_concurrently(
        folder.spark,
        lambda: folder.table("history").replace(combine_histories(fits).coalesce(1)),
        lambda: save_models(
            folder, [(fit.model, asdict(fit.optimizer)) for fit in fits]
        ),
    )


def load_model(folder: OutputFolder, optimizer: str | None = None) -> Model:
    """Load the latest saved model for ``optimizer``, which can be omitted if the folder holds only one model."""
    rows = [
        row
        for row in folder.table("models", MODEL_SCHEMA).read().collect()
        if optimizer in (None, row.optimizer)
    ]
    if len(rows) != 1:
        raise LookupError(
            f"{folder.path} holds {len(rows)} models{f' trained by {optimizer!r}' if optimizer else ''}"
        )
    (row,) = rows
    return Model(
        tuple(row.weights or ()),
        tuple(row.state or ()),
        row.optimizer,
        row.epochs,
        row.next_block,
    )
