"""Command-line interface: ``train`` for any Parquet table, plus one subcommand per built-in job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from slopewise.errors import DivergedError, NoExamplesError
from slopewise.jobs import MODULES, discover_jobs
from slopewise.model import initialize_model
from slopewise.operators.study import train
from slopewise.optimizers import OPTIMIZERS, Optimizer
from slopewise.sinks import OutputFolder, load_model
from slopewise.sources import Examples, from_columns, from_pairs
from slopewise.sources.examples import DEFAULT_BLOCKS

log = logging.getLogger(__name__)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OPTIMIZER_DEFAULTS = {
    field.name: field.default for cls in OPTIMIZERS.values() for field in fields(cls)
}
"""Hyperparameters across all optimizers, each with a default value used to infer its type."""


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> int:
    """Run a command and return its exit code: 1 if there were no valid examples or training diverged.

    The default commands are ``train`` and the built-in jobs. Pass ``modules`` to expose their jobs instead.
    """
    options = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"slopewise {options.command}")
    spark = builder.config(map=SESSION_DEFAULTS | dict(options.conf)).getOrCreate()
    try:
        result = options.run(spark, options)
    except (NoExamplesError, DivergedError) as error:
        log.error("%s", error)
        return 1
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(options.show, truncate=False)
    return 0


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="else print this many of its rows",
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    parser = argparse.ArgumentParser("slopewise", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(func)
        summary = description.partition("\n")[0].replace("%", "%%")
        return subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )

    if modules is MODULES:
        _add_training_options(add_command("train", _train))
    for name, job in discover_jobs(modules).items():
        _add_job_options(add_command(name, job), job)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the ``data_dir`` argument and an option for each remaining job parameter."""
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type = str if parameter.default is None else type(parameter.default)
        parser.add_argument(
            _to_cli_flag(parameter.name),
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )
    parser.set_defaults(
        run=partial(_run_job, job, [parameter.name for parameter in parameters])
    )


def _run_job(
    job: Callable[..., DataFrame],
    names: Sequence[str],
    spark: SparkSession,
    options: argparse.Namespace,
) -> DataFrame:
    return job(
        spark, options.data_dir, **{name: getattr(options, name) for name in names}
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", help="a Parquet file or folder")
    parser.add_argument(
        "--features",
        nargs="+",
        required=True,
        help="numeric columns, or one column of vectors",
    )
    parser.add_argument(
        "--width",
        type=int,
        help="the length of the vectors, if the features are such a column",
    )
    parser.add_argument(
        "--intercept",
        action="store_true",
        help="put a constant 1 before numeric columns",
    )
    parser.add_argument("--label", required=True)
    parser.add_argument(
        "--key",
        nargs="+",
        default=(),
        help="the columns that give a row its block and its turn",
    )
    parser.add_argument("--blocks", type=int, default=DEFAULT_BLOCKS)
    parser.add_argument(
        "--averaged",
        action="store_true",
        help="train the blocks side by side and average them",
    )
    parser.add_argument(
        "--key-range",
        type=int,
        metavar="N",
        help="with --averaged: a block per N consecutive keys",
    )
    parser.add_argument(
        "--start",
        metavar="FOLDER",
        help="go on from the model in the output of an earlier call",
    )
    parser.add_argument(
        "--output", help="a folder for the tables rejected, history and models"
    )
    parser.add_argument("--optimizer", choices=OPTIMIZERS, default="batch")
    for name, value in OPTIMIZER_DEFAULTS.items():
        kwargs = (
            {"action": "store_true"}
            if isinstance(value, bool)
            else {"type": type(value)}
        )
        parser.add_argument(
            _to_cli_flag(name),
            default=None,
            help="a setting of the optimizer",
            **kwargs,
        )
    parser.set_defaults(run=_train, refuse=parser.error)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit a model to any Parquet table and return the weights after each step."""
    try:
        optimizer = _build_optimizer(options)
        examples = _examples(spark.read.parquet(options.table), options)
        saved_model = (
            load_model(OutputFolder(spark, options.start)) if options.start else None
        )
        initial_model = initialize_model(saved_model, optimizer, examples.width)
    except (LookupError, TypeError, ValueError) as error:
        options.refuse(str(error))
    return train(
        examples, optimizer, options.output, options.averaged, initial_model
    ).history


def _build_optimizer(options: argparse.Namespace) -> Optimizer:
    optimizer_cls = OPTIMIZERS[options.optimizer]
    overrides = {
        name: getattr(options, name)
        for name in OPTIMIZER_DEFAULTS
        if getattr(options, name) is not None
    }
    if unsupported := sorted(
        overrides.keys() - {field.name for field in fields(optimizer_cls)}
    ):
        raise ValueError(
            f"{optimizer_cls.name} does not take {', '.join(map(_to_cli_flag, unsupported))}"
        )
    return optimizer_cls(**overrides)


def _examples(df: DataFrame, options: argparse.Namespace) -> Examples:
    if options.width is None:
        examples = from_columns(
            df, options.features, options.label, options.key, options.intercept
        )
    elif len(options.features) == 1 and not options.intercept:
        examples = from_pairs(
            df, options.width, options.key, options.features[0], options.label
        )
    else:
        raise ValueError(
            "--width goes with one column of vectors, and without --intercept"
        )
    if options.key_range is None:
        return examples.from_files().in_blocks(options.blocks)
    if not options.averaged:
        raise ValueError("--key-range goes with --averaged")
    return examples.from_files().in_key_ranges(options.key_range)
