"""Single-pass hyperparameter sweeps and cross-validation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from slopewise.errors import NoExamplesError, require_finite
from slopewise.frames import create_local_df
from slopewise.operators.averaging import local_block_mean
from slopewise.operators.training import Trainer
from slopewise.optimizers import Batch, BlockBatch, LinearOptimizer
from slopewise.plans import affine
from slopewise.plans.moments import GroupMoments
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import UpdateMap, cross_products
from slopewise.sources.examples import Examples, compute_block_id


class Trial(NamedTuple):
    """The final weights and loss of one configuration; both are None if it is worse than the untrained model."""

    optimizer: Batch | BlockBatch | LinearOptimizer
    weights: tuple[float, ...] | None
    mse: float | None

    @property
    def diverged(self) -> bool:
        return self.mse is None


def sweep(
    examples: Examples, optimizers: Sequence[Batch | BlockBatch | LinearOptimizer]
) -> list[Trial]:
    """Train each optimizer configuration from zeros, sharing one pass over the examples."""
    trainer = Trainer(examples)
    trainer.prepare(optimizers)
    baseline_mse = trainer.loss(np.zeros(examples.width))
    trials = []
    for optimizer in optimizers:
        weights = trainer.final_weights(optimizer)
        mse = trainer.loss(weights)
        if math.isfinite(mse) and mse <= baseline_mse:
            trials.append(Trial(optimizer, tuple(weights.tolist()), mse))
        else:
            trials.append(Trial(optimizer, None, None))
    return trials


def select_best_trials(trials: Sequence[Trial]) -> list[Trial]:
    """Return the lowest-loss trial per optimizer type, skipping diverged trials. Ties keep the first trial."""
    best_by_name: dict[str, Trial] = {}
    for trial in sorted(
        (trial for trial in trials if not trial.diverged), key=lambda trial: trial.mse
    ):
        best_by_name.setdefault(trial.optimizer.name, trial)
    return list(best_by_name.values())


def sweep_block_counts(
    examples: Examples, block_counts: Sequence[int], rate: float = 1e-6, epochs: int = 3
) -> DataFrame:
    """Return the final ``weights`` and ``mse`` of two training strategies for each ``n_blocks``.

    The ``optimizer`` is ``block_batch`` (one step per block) or ``averaged`` (SGD on all blocks in
    parallel). Rows within a block are ordered by key regardless of the block count, so the
    examples are sorted once and then grouped into blocks for each count.
    """
    if not examples.key:
        raise ValueError("comparing block counts needs examples with a key")
    width = examples.width
    block_counts = sorted(set(block_counts))
    # Offset the block IDs to be unique across block counts, so each row can list all the blocks it belongs to.
    offsets = dict(zip(block_counts, accumulate(block_counts, initial=0)))
    block_ids = array(
        *(
            compute_block_id(examples.rows, examples.key, count) + offset
            for count, offset in offsets.items()
        )
    )
    partitions = PartitionedExamples.by_key(
        examples.with_column("number", block_ids), ["number"], sum(block_counts)
    )
    records = partitions.collect(
        {"update": UpdateMap(width, rate), "products": cross_products(width)}
    )
    if not records:
        raise NoExamplesError()
    optimizer = BlockBatch(rate, epochs)
    rows = []
    coarsest_moments = None
    for count, offset in offsets.items():
        block_records = [
            r | {"block_id": r["number"] - offset}
            for r in records
            if 0 <= r["number"] - offset < count
        ]
        moments = GroupMoments.of_records(
            examples.in_blocks(count), "block_id", block_records
        )
        coarsest_moments = coarsest_moments or moments
        epoch_maps = {
            "block_batch": reduce(
                affine.compose,
                (block.step_map(optimizer) for block in moments.groups.values()),
            ),
            "averaged": local_block_mean(
                [r["n_rows"] for r in block_records],
                [r["update"] for r in block_records],
            ).value,
        }
        for name, epoch_map in epoch_maps.items():
            weights = affine.apply_repeatedly(epoch_map, np.zeros(width), epochs)
            require_finite(weights, f"{epochs} epochs of {name} on {count} blocks")
            rows.append((name, count, weights, coarsest_moments.mse(weights)))
    return create_local_df(
        examples.spark,
        rows,
        "optimizer string, n_blocks int, weights array<double>, mse double",
    )


def cross_validate(
    examples: Examples, optimizer: BlockBatch | LinearOptimizer
) -> DataFrame:
    """Cross-validate by block, returning ``n_train``, ``n_test``, ``train_mse`` and ``test_mse`` per ``fold``.

    The loss of an empty split is null. All folds reuse the same per-block summaries.
    """
    trainer = Trainer(examples)
    trainer.prepare([optimizer])
    moments, rows = trainer.moments, []
    for fold in range(examples.n_blocks):
        train_blocks = [block for block in range(examples.n_blocks) if block != fold]
        weights = trainer.final_weights(optimizer, train_blocks)
        n_test = moments[fold].n_rows
        n_train = moments.total.n_rows - n_test
        train_mse = moments.mse(weights, train_blocks) if n_train else None
        rows.append(
            (
                fold,
                n_train,
                n_test,
                train_mse,
                moments.mse(weights, [fold]) if n_test else None,
            )
        )
    schema = (
        "fold int, n_train bigint, n_test bigint, train_mse double, test_mse double"
    )
    return create_local_df(examples.spark, rows, schema)
