"""Parallel training across blocks with parameter averaging (based on Zinkevich et al., 2010)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr

from slopewise.errors import NoExamplesError, require_finite
from slopewise.model import (
    WHOLE_TABLE_BLOCK_ID,
    Fit,
    Model,
    Step,
    split_vector,
    initialize_model,
)
from slopewise.operators.training import Trainer
from slopewise.optimizers import LinearOptimizer, PerRowOptimizer
from slopewise.plans import affine
from slopewise.plans.batches import small_batches
from slopewise.plans.layout import get_max_partitions
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.relay import TrainingSpec, group_relay
from slopewise.plans.summaries import Reduction, UpdateMap, is_composable
from slopewise.sources.examples import Examples
from slopewise.threads import run_concurrently


class BlockMean(NamedTuple):
    """The mean of an array over the non-empty blocks, weighted by row count."""

    n_blocks: int
    n_rows: int
    value: np.ndarray


def fit_averaged(
    examples: Examples, optimizer: PerRowOptimizer, start: Model | None = None
) -> Fit:
    """Train all blocks from the same state in each epoch, then average their states weighted by row count.

    The weights differ from those of sequential training, but this scales out for every optimizer,
    including adaptive ones. The fit has one step per epoch and counts only non-empty blocks.
    """
    start = initialize_model(start, optimizer, examples.width)
    if not is_composable(optimizer, examples.width):
        return _fit_with_shared_passes(examples, {optimizer: start})[0]
    # The mean of affine maps is itself affine, so one pass is enough for all epochs.
    mean_map = _average_update_maps(examples, optimizer)
    state = start.vector
    epoch_means = []
    for _ in range(optimizer.epochs):
        state = affine.apply(mean_map.value, state)
        epoch_means.append(mean_map._replace(value=state))
    return _build_fit(examples, optimizer, start, epoch_means)


def fit_all_averaged(
    examples: Examples, optimizers: Sequence[PerRowOptimizer]
) -> list[Fit]:
    """Run ``fit_averaged`` from zero weights for each optimizer.

    Optimizers that need a pass per epoch share those passes and a single sort.
    """
    composable = [opt for opt in optimizers if is_composable(opt, examples.width)]
    initial_models = {
        opt: initialize_model(None, opt, examples.width)
        for opt in optimizers
        if opt not in composable
    }
    shared_pass_fits, *composable_fits = run_concurrently(
        examples.spark,
        lambda: (
            _fit_with_shared_passes(examples, initial_models) if initial_models else []
        ),
        *(partial(fit_averaged, examples, opt) for opt in composable),
    )
    fits = {fit.optimizer: fit for fit in (*shared_pass_fits, *composable_fits)}
    return [fits[opt] for opt in optimizers]


def fit_in_ranges(examples: Examples, optimizer: PerRowOptimizer, span: int) -> Fit:
    """Train blocks sequentially from zero weights, with parameter averaging within each block.

    Each block is split into ranges of ``span`` keys, which are trained in parallel. Unlike
    ``fit_averaged``, this records one step per block per epoch, so its history aligns with that of
    ``Trainer.fit``. The examples are shuffled once, and each step processes only its own block.
    """
    # Prefix the group key with the block id so that a block's ranges are sorted and cached together.
    group_key = concat_ws(" ", "_block", "block_id")
    keyed = (
        examples.with_column("_block", col("block_id"))
        .in_key_ranges(span)
        .with_column("_cell", group_key)
    )
    state = initialize_model(None, optimizer, examples.width).vector
    one_epoch = replace(optimizer, epochs=1)
    steps = []
    with group_relay(keyed, "_cell", reused=True) as ranges:
        for step, (epoch, block) in enumerate(
            product(range(1, optimizer.epochs + 1), examples.blocks), start=1
        ):
            block_ranges = ranges.where(col("_cell").startswith(f"{block} "))
            mean = _distributed_block_mean(
                block_ranges.run({"state": TrainingSpec(one_epoch, state)}), "state"
            ) or BlockMean(0, 0, state)
            state = mean.value
            require_finite(
                state[: examples.width],
                f"step {step} (epoch {epoch}) of {optimizer.name}",
            )
            steps.append(
                Step(
                    step,
                    epoch,
                    block,
                    mean.n_rows,
                    mean.n_rows,
                    *split_vector(state, examples.width),
                )
            )
            if step == len(examples.blocks) and not any(
                completed.n_rows for completed in steps
            ):
                raise NoExamplesError()
    return Fit(examples.spark, optimizer, len(examples.blocks), steps)


def _fit_with_shared_passes(
    examples: Examples, initial_models: Mapping[PerRowOptimizer, Model]
) -> list[Fit]:
    for opt in initial_models:
        if not isinstance(opt, PerRowOptimizer):
            raise TypeError(
                f"{opt.name} does not update row by row, so there is nothing to average"
            )
    states = {opt: start.vector for opt, start in initial_models.items()}
    epoch_means = {opt: [] for opt in initial_models}
    n_epochs = max(opt.epochs for opt in initial_models)
    with group_relay(examples, "block_id", reused=n_epochs > 1) as blocks:
        for epoch_index in range(n_epochs):
            active = [opt for opt in initial_models if epoch_index < opt.epochs]
            specs = {
                f"state_{i}": TrainingSpec(replace(opt, epochs=1), states[opt])
                for i, opt in enumerate(active)
            }
            mean = _distributed_block_mean(
                blocks.run(specs).withColumn("states", concat(*specs)), "states"
            )
            if mean is None:
                raise NoExamplesError()
            for opt, state in zip(
                active,
                np.split(mean.value, np.cumsum([len(states[opt]) for opt in active])),
            ):
                require_finite(
                    state[: examples.width],
                    f"epoch {epoch_index + 1} of averaged {opt.name}",
                )
                states[opt] = state
                epoch_means[opt].append(mean._replace(value=state))
    return [
        _build_fit(examples, opt, start, epoch_means[opt])
        for opt, start in initial_models.items()
    ]


def _build_fit(
    examples: Examples,
    optimizer: PerRowOptimizer,
    start: Model,
    epoch_means: Sequence[BlockMean],
) -> Fit:
    steps = [
        Step(
            epoch,
            epoch,
            WHOLE_TABLE_BLOCK_ID,
            mean.n_rows,
            mean.n_rows,
            *split_vector(mean.value, examples.width),
        )
        for epoch, mean in enumerate(epoch_means, start=start.epochs + 1)
    ]
    return Fit(examples.spark, optimizer, epoch_means[-1].n_blocks, steps)


def _average_update_maps(examples: Examples, optimizer: LinearOptimizer) -> BlockMean:
    """Average the per-block update maps, aggregating on the executors if the maps are numerous or large."""
    if examples.n_blocks is not None and Trainer(examples).has_room_for(optimizer):
        effects = (
            Trainer(examples).epoch_effects(replace(optimizer, in_turn=False)).values()
        )
        effects = [effect for effect in effects if effect.n_rows]
        return local_block_mean(
            [effect.n_rows for effect in effects], [effect.map for effect in effects]
        )
    update_map = UpdateMap.for_rule(optimizer, examples.width)
    blocks_df = PartitionedExamples.by_group(examples, ["block_id"]).summarize(
        {"update": update_map}
    )
    reductions = {
        "rows": Reduction((1,), lambda rows: rows[:, 0].sum()),
        "maps": Reduction(update_map.shape, lambda rows: rows[:, 0] @ rows[:, 1:]),
    }
    partitioned = PartitionedExamples(
        blocks_df,
        examples.width,
        get_max_partitions(examples.spark),
        by=(),
        columns=("n_rows", "update"),
    )
    totals = partitioned.collect_whole(reductions)
    if totals is None:
        raise NoExamplesError()
    return BlockMean(
        totals["n_rows"], int(totals["rows"][0]), totals["maps"] / totals["rows"][0]
    )


def local_block_mean(row_counts: list[int], values: list[np.ndarray]) -> BlockMean:
    """Compute the ``BlockMean`` of a small number of per-block arrays already in memory."""
    if not row_counts:
        raise NoExamplesError()
    with np.errstate(all="ignore"):
        return BlockMean(
            len(row_counts),
            sum(row_counts),
            np.average(values, axis=0, weights=row_counts),
        )


def _distributed_block_mean(blocks_df: DataFrame, column: str) -> BlockMean | None:
    """Compute the ``BlockMean`` of ``column`` in Spark, or return None if there are no blocks.

    Only one row per array element is collected to the driver, regardless of the number of blocks.
    """
    # A non-outer explode makes Spark filter out empty arrays first, which would train every block twice.
    by_position = (
        blocks_df.selectExpr(
            "n_rows", f"posexplode_outer(`{column}`) AS (position, value)"
        )
        .groupBy("position")
        .agg(
            expr("count(*) AS n_blocks"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_rows * value) / sum(n_rows) AS mean"),
        )
    )
    with small_batches(blocks_df.sparkSession):
        means = by_position.toArrow().sort_by("position")
    if not means.num_rows:
        return None
    return BlockMean(
        means["n_blocks"][0].as_py(),
        means["n_rows"][0].as_py(),
        means["mean"].to_numpy(),
    )
