"""End-to-end training runs that produce a rejected-row report, training histories and models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from slopewise.model import Fit, Model, combine_histories, initialize_model
from slopewise.operators.averaging import fit_averaged, fit_in_ranges
from slopewise.operators.comparison import pivot_weights_by_optimizer
from slopewise.operators.training import Trainer
from slopewise.optimizers import Optimizer, PerRowOptimizer
from slopewise.sinks import OutputFolder, load_model, save_fits, set_aside
from slopewise.sources.examples import Examples
from slopewise.threads import run_concurrently


def train(
    examples: Examples,
    optimizer: Optimizer,
    output_path: str | None = None,
    averaged: bool = False,
    start: Model | str | None = None,
) -> Fit:
    """Fit one model on all examples and report the number of rejected rows.

    If ``averaged`` is set, blocks are trained in parallel and averaged instead of trained sequentially.
    If ``output_path`` is given, the ``rejected``, ``history`` and ``models`` tables are written there.

    ``start`` is a model to warm-start from, or the output folder of an earlier call. An optimizer of
    the same type also inherits its state and epoch count. A model with the wrong width, or
    with a null or non-finite weight, raises ``ValueError`` before any example is read.
    """
    if not isinstance(start, Model | None):
        start = load_model(OutputFolder(examples.spark, start))
    start = initialize_model(start, optimizer, examples.width)

    def fit() -> list[Fit]:
        return [
            (
                fit_averaged(examples, optimizer, start)
                if averaged
                else Trainer(examples).fit(optimizer, start)
            )
        ]

    return _run_fits(
        examples,
        fit,
        OutputFolder(examples.spark, output_path) if output_path else None,
    )[0]


def run_study(
    examples: Examples,
    optimizers: Sequence[Optimizer],
    output_path: str | None = None,
    warm_starts: Mapping[Optimizer, Optimizer] | None = None,
    range_spans: Mapping[PerRowOptimizer, int] | None = None,
) -> DataFrame:
    """Train with optimizers of different types and return the weights at each step, pivoted by optimizer.

    The ``rejected``, ``history`` and ``models`` tables are written to ``output_path``, which defaults to a new
    subfolder of the shared folder. ``warm_starts`` maps an optimizer to the one whose result initializes it.
    Optimizers in ``range_spans`` are trained by ``fit_in_ranges`` with the given span.
    """
    names = [optimizer.name for optimizer in optimizers]
    spans = range_spans or {}
    if len(set(names)) < len(names):
        raise ValueError(
            "a study tells its fits apart by the kind of optimizer; use a sweep for settings"
        )
    if warm_starts and spans.keys() & {*warm_starts, *warm_starts.values()}:
        raise ValueError(
            "an optimizer that is averaged over key ranges can take no part in a warm start"
        )

    def fit() -> list[Fit]:
        sequential_fits, *range_fits = run_concurrently(
            examples.spark,
            lambda: Trainer(examples).fit_all(
                [optimizer for optimizer in optimizers if optimizer not in spans],
                warm_starts,
            ),
            *(
                partial(fit_in_ranges, examples, optimizer, span)
                for optimizer, span in spans.items()
            ),
        )
        return [*sequential_fits, *range_fits]

    fits = _run_fits(examples, fit, OutputFolder(examples.spark, output_path))
    return pivot_weights_by_optimizer(combine_histories(fits).coalesce(1), names)


def _run_fits(
    examples: Examples, fit_fn: Callable[[], list[Fit]], folder: OutputFolder | None
) -> list[Fit]:
    validation = examples.screening
    if folder is None:
        # Training already counts the valid rows, so the rejected count needs no separate scan.
        fits, _ = run_concurrently(examples.spark, fit_fn, lambda: validation.n_input)
        set_aside(validation, n_used=fits[0].n_rows)
    else:
        fits, _ = run_concurrently(
            examples.spark, fit_fn, lambda: set_aside(validation, folder)
        )
        save_fits(folder, fits)
    return fits
