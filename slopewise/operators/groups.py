"""Per-group model training that scales to any number of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    when,
)

from slopewise.functions import all_finite, is_finite, vec_literal
from slopewise.optimizers import LinearOptimizer, PerRowOptimizer
from slopewise.plans import affine
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.relay import TrainingSpec, group_relay
from slopewise.plans.runs import to_matrix, to_vectors
from slopewise.plans.summaries import LossFactor, Summary, UpdateMap, is_composable
from slopewise.sources.examples import Examples

GROUP_COLUMN = "_group"
"""Internal alias for the caller's group column, to avoid name collisions with columns used by the plans."""


def fit_groups(
    examples: Examples,
    by: str,
    optimizers: Sequence[PerRowOptimizer],
    initial_weights: Sequence[float] | None = None,
    with_loss: bool = False,
) -> DataFrame:
    """Train one model per group and optimizer, in key order. Rows with a null group key are dropped.

    Returns one row per group and ``optimizer`` with ``n_rows``, the final ``weights`` and, if ``with_loss``
    is set, the group's ``mse``. A diverged model has null results and does not affect the others.
    """
    examples, width = _with_group_key(examples, by), examples.width
    weights = (
        np.zeros(width)
        if initial_weights is None
        else np.asarray(initial_weights, dtype=float)
    )
    specs = {
        f"_rule_{index}": TrainingSpec(
            optimizer, np.pad(weights, (0, width * optimizer.has_memory))
        )
        for index, optimizer in enumerate(optimizers)
    }
    summaries = {"_factor": LossFactor(width)} if with_loss else {}
    # Only non-composable optimizers fall back to processing a large group's rows sequentially.
    composable_specs = {
        name: spec for name, spec in specs.items() if is_composable(spec.rule, width)
    }
    groups_df = (
        _fit_from_update_maps(examples, composable_specs, summaries)
        if composable_specs or summaries
        else None
    )
    if sequential_specs := {
        name: spec for name, spec in specs.items() if name not in composable_specs
    }:
        with group_relay(examples, GROUP_COLUMN) as runner:
            states_df = runner.run(sequential_specs)
        groups_df = (
            states_df
            if groups_df is None
            else groups_df.join(states_df.drop("n_rows").hint("merge"), GROUP_COLUMN)
        )

    stack_args = ", ".join(
        f"'{optimizer.name}', slice({name}, 1, {width})"
        for name, (optimizer, _) in specs.items()
    )
    models_df = groups_df.selectExpr(
        "*", f"stack({len(specs)}, {stack_args}) AS (optimizer, weights)"
    )
    result_cols, is_valid = ["weights"], all_finite("weights")
    if with_loss:
        models_df = models_df.withColumn(
            "mse", _squared_error("_factor", "weights", width) / col("n_rows")
        )
        result_cols, is_valid = ["weights", "mse"], is_valid & is_finite("mse")
    masked_cols = (
        when(is_valid, col(col_name)).alias(col_name) for col_name in result_cols
    )
    return models_df.select(
        col(GROUP_COLUMN).alias(by), "optimizer", "n_rows", *masked_cols
    )


def _with_group_key(examples: Examples, by: str) -> Examples:
    return examples.with_column(GROUP_COLUMN, col(f"`{by}`")).where(
        f"{GROUP_COLUMN} IS NOT NULL"
    )


def _fit_from_update_maps(
    examples: Examples,
    specs: Mapping[str, TrainingSpec],
    summaries: Mapping[str, Summary],
) -> DataFrame:
    """Compute each group's final states and summaries, splitting large groups across tasks."""
    update_maps = {
        name: UpdateMap.for_rule(spec.rule, examples.width)
        for name, spec in specs.items()
    }
    states = {
        name: apply_update_map(
            update_maps[name], col(name), vec_literal(initial_state), optimizer.epochs
        )
        for name, (optimizer, initial_state) in specs.items()
    }
    return (
        PartitionedExamples.by_group(examples, [GROUP_COLUMN])
        .summarize({**update_maps, **summaries})
        .withColumns(states)
    )


def resume_group_training(
    examples: Examples,
    by: str,
    optimizer: LinearOptimizer,
    models_df: DataFrame,
    last: Sequence[str] = (),
) -> DataFrame:
    """Resume training each group's model on that group's examples.

    ``models_df`` has one row per group with its ``state``: the weights, then the velocity if any. The result
    keeps those columns and covers every group with a model or examples, with the updated ``state``, ``n_rows``
    and the ``last`` columns of the group's last example. Groups without a model are initialized to zeros.
    """
    update_map = UpdateMap.for_rule(optimizer, examples.width)
    updates_df = PartitionedExamples.by_group(
        _with_group_key(examples, by), [GROUP_COLUMN]
    ).summarize({"_update": update_map}, last)
    updated_cols = {
        "state": apply_update_map(
            update_map, col("_update"), col("state"), optimizer.epochs
        ),
        "n_rows": expr("coalesce(n_rows, 0)"),
    }
    return (
        models_df.join(updates_df.withColumnRenamed(GROUP_COLUMN, by), by, "full")
        .withColumns(updated_cols)
        .drop("_update")
    )


def apply_update_map(
    update_map: UpdateMap, summary: Column, state: Column, n_epochs: int = 1
) -> Column:
    """Apply ``UpdateMap.advance`` to columns. A null map defaults to the identity and a null state to zeros."""

    @arrow_udf("array<double>")
    def advance(summaries: pa.Array, states: pa.Array) -> pa.Array:
        return to_vectors(
            update_map.advance(
                to_matrix(summaries).reshape(-1, *update_map.shape),
                to_matrix(states),
                n_epochs,
            )
        )

    identity_map = np.zeros(update_map.shape)
    identity_map[: update_map.size] = affine.identity(update_map.size)
    zeros = array_repeat(lit(0.0), update_map.size + update_map.scored)
    return advance(
        coalesce(summary, vec_literal(identity_map.ravel())), coalesce(state, zeros)
    )


def _squared_error(factor_col: str, weights_col: str, width: int) -> Column:
    """Compute the sum of squared errors from each row's flattened loss factor and weights."""
    term = f"get({factor_col}, i * {width + 1} + j) * get({weights_col}, j)"
    error = f"aggregate(sequence(0, {width - 1}), get({factor_col}, i * {width + 1} + {width}), (sum, j) -> sum + {term})"
    return expr(
        f"aggregate(sequence(0, {width}), 0D, (total, i) -> total + pow({error}, 2))"
    )
