"""Built-in jobs for the tables in ``slopewise.sources.tables``.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write
tables also take an ``output`` directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from slopewise.jobs import (
    blocking,
    comparisons,
    evaluation,
    gradients,
    loading,
    per_source,
    resuming,
    streams,
    studies,
    training,
    tuning,
    vectors,
)

MODULES = (
    studies,
    training,
    resuming,
    per_source,
    comparisons,
    tuning,
    evaluation,
    streams,
    loading,
    blocking,
    gradients,
    vectors,
)


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs keyed by name: the public functions defined in ``modules`` that take a ``data_dir`` parameter."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }
