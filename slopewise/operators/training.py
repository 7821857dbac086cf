"""Train a single model on all examples, in block order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from slopewise.errors import NoExamplesError, require_finite
from slopewise.functions import all_finite
from slopewise.model import (
    WHOLE_TABLE_BLOCK_ID,
    Fit,
    Model,
    Step,
    split_vector,
    initialize_model,
)
from slopewise.operators.gradients import gradient_sum, gradient_total
from slopewise.operators.scoring import error_measures
from slopewise.optimizers import (
    Adagrad,
    Batch,
    BlockBatch,
    LinearOptimizer,
    MeanGradientOptimizer,
    MiniBatch,
    Normalized,
    Optimizer,
    PerRowOptimizer,
)
from slopewise.plans import affine, parareal
from slopewise.plans.chain import AffineMapChain
from slopewise.plans.moments import GroupMoments, Moments
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.relay import SequentialBlockTrainer, block_relay
from slopewise.plans.resampling import Resamples, WeightedTotal
from slopewise.plans.summaries import (
    LANE_WIDTH,
    Summary,
    UpdateMap,
    cross_products,
    fits_in_matrix,
)
from slopewise.sinks.folders import checkpoint
from slopewise.sources.examples import Examples
from slopewise.threads import run_concurrently

KEPT_BYTES = 1 << 29
"""Driver memory budget for the matrices of one fit. Above this size they stay on the executors."""

MIXED_BLOCK_BYTES = 1 << 20
"""If all block summaries fit in this size, every task holds all of them and rows are sorted by key only."""


class TrainingStep(NamedTuple):
    """The position of a step in a training run."""

    step: int
    epoch: int
    block_id: int


class StepTransform(NamedTuple):
    """The state update of one training step as an affine map, with its row and draw counts."""

    n_rows: int
    n_draws: int
    map: np.ndarray


StepResult = tuple[int, int, np.ndarray]
"""The row count, draw count and resulting state of a training step."""


class Trainer:
    """Fits models to one dataset with as few scans as the optimizers allow.

    For non-adaptive optimizers, the examples are reduced to one affine map per block in a single
    parallel pass, regardless of the epoch count. The maps are cached on the driver if small, otherwise
    on the executors, so later fits with the same optimizer need no further scans, from any initial state.
    """

    def __init__(self, examples: Examples, moments: GroupMoments | None = None) -> None:
        self.examples = examples
        self._blocks = examples.blocks
        self._moments = moments
        self._row_effects: dict[UpdateMap, dict[int, StepTransform]] = {}
        self._chains: dict[Optimizer, AffineMapChain] = {}

    @property
    def moments(self) -> GroupMoments:
        """The per-block moments, computed lazily and cached."""
        if self._moments is None:
            self._moments = GroupMoments.scan(
                self.examples, "block_id", len(self._blocks)
            )
        return self._moments

    def loss(self, weights: Sequence[float]) -> float:
        """Return the mean squared error over all examples for the given weights."""
        if self.has_room_for(BlockBatch()):
            return self.moments.mse(weights)
        return error_measures(self.examples, np.array([weights]))[0].mse

    def fit(
        self, optimizer: Optimizer, start: Model | None = None, until: int | None = None
    ) -> Fit:
        """Train from zeros or from ``start``, for the optimizer's epochs or up to step ``until``.

        Resuming from a model continues its epoch and step counts. Raises ``NoExamplesError``
        if the dataset is empty, and ``DivergedError`` at the first non-finite step.
        """
        with self._relay_for([optimizer]) as sequential_trainer:
            return self._fit(optimizer, sequential_trainer, start, until)

    def fit_all(
        self,
        optimizers: Sequence[Optimizer],
        warm_starts: Mapping[Optimizer, Optimizer] | None = None,
    ) -> list[Fit]:
        """Fit one model per optimizer, sharing one sort. Fits that need their own pass run concurrently.

        ``warm_starts`` maps an optimizer to the one whose final weights it starts from.
        """
        warm_starts, fits = warm_starts or {}, {}
        cold_starts = [
            optimizer for optimizer in optimizers if optimizer not in warm_starts
        ]
        standalone = [
            opt
            for opt in cold_starts
            if isinstance(opt, PerRowOptimizer | MiniBatch)
            and not self._is_composed(opt)
        ]
        with self._relay_for(optimizers) as sequential_trainer:

            def fit_one(optimizer: Optimizer, start: Model | None = None) -> None:
                fits[optimizer] = self._fit(optimizer, sequential_trainer, start)

            def fit_with_shared_pass() -> None:
                self.prepare(
                    optimizers,
                    (
                        sequential_trainer.pieces
                        if sequential_trainer and sequential_trainer.stored
                        else None
                    ),
                )
                for optimizer in cold_starts:
                    if optimizer not in standalone:
                        fit_one(optimizer)

            run_concurrently(
                self.examples.spark,
                fit_with_shared_pass,
                *(partial(fit_one, optimizer) for optimizer in standalone),
            )
            for target, source in warm_starts.items():
                fit_one(target, Model(fits[source].model.weights))
        return [fits[optimizer] for optimizer in optimizers]

    def final_weights(
        self, optimizer: Optimizer, blocks: Iterable[int] | None = None
    ) -> np.ndarray:
        """Train from zeros, on only ``blocks`` if given, and return the final weights, which may be non-finite.

        If an epoch reduces to one affine map, no history is built, so the epoch count can be arbitrarily large.
        """
        width, blocks = self.examples.width, None if blocks is None else sorted(blocks)
        start = initialize_model(None, optimizer, width)
        block_filter = lit(True) if blocks is None else col("block_id").isin(blocks)
        if not self._has_epoch_map(optimizer):
            trainer = Trainer(self.examples.where(block_filter))
            with trainer._relay_for([optimizer]) as sequential_trainer:
                *_, (_, _, state) = trainer._outcomes(
                    optimizer,
                    sequential_trainer,
                    start,
                    self._visits(optimizer, start, None),
                )
            return state[:width]
        if self.has_room_for(optimizer):
            transforms = self.epoch_effects(optimizer)
            maps = [
                transforms[block].map
                for block in (transforms if blocks is None else blocks)
            ]
            epoch_map = (
                reduce(affine.compose, maps)
                if maps
                else affine.identity(len(start.vector))
            )
        else:
            epoch_map = self.chain(optimizer).where(block_filter).epoch_map
        return affine.apply_repeatedly(epoch_map, start.vector, optimizer.epochs)[
            :width
        ]

    def chain(self, optimizer: Optimizer) -> AffineMapChain:
        """Return the executor-side equivalent of ``epoch_effects``, for maps too large for the driver."""
        if not self._has_epoch_map(optimizer):
            raise TypeError(
                f"an epoch of {optimizer.name} on these examples is not an affine map"
            )
        rule = replace(optimizer, epochs=1)
        if rule not in self._chains:
            self._chains[rule] = AffineMapChain.of(self.examples, rule)
        return self._chains[rule]

    def epoch_effects(self, optimizer: Optimizer) -> Mapping[int, StepTransform]:
        """Return one epoch's step transforms by block ID, for optimizers whose epochs are all identical."""
        if isinstance(optimizer, Batch):
            return {
                WHOLE_TABLE_BLOCK_ID: _build_mean_step_transform(
                    optimizer, self.moments.total
                )
            }
        if isinstance(optimizer, BlockBatch):
            return {
                block: _build_mean_step_transform(optimizer, self.moments[block])
                for block in self._blocks
            }
        if not self._is_composed(optimizer):
            raise TypeError(
                f"an epoch of {optimizer.name} on these examples cannot be kept as an affine map"
            )
        self.prepare([optimizer])
        return self._row_effects[UpdateMap.for_rule(optimizer, self.examples.width)]

    def prepare(
        self,
        optimizers: Iterable[Optimizer],
        partitions: PartitionedExamples | None = None,
    ) -> None:
        """Precompute the block maps for the linear per-row optimizers in ``optimizers`` in one pass.

        The pass sorts the examples unless presorted ``partitions`` are provided.
        """
        width = self.examples.width
        required_updates = dict.fromkeys(
            UpdateMap.for_rule(opt, width)
            for opt in optimizers
            if self._is_composed(opt)
        )
        updates = {
            f"update_{i}": update
            for i, update in enumerate(required_updates)
            if update not in self._row_effects
        }
        if not updates:
            return
        # With few features, computing the moments in this pass is nearly free and may save a later scan.
        include_moments = self._moments is None and width <= LANE_WIDTH
        summaries = updates | (
            {"products": cross_products(width)} if include_moments else {}
        )
        records = (partitions or self._sorted_pieces(summaries)).collect(summaries)
        if include_moments:
            self._moments = GroupMoments.of_records(self.examples, "block_id", records)
        for name, update in updates.items():
            transforms = dict.fromkeys(
                self._blocks, StepTransform(0, 0, affine.identity(update.size))
            )
            transforms |= {
                r["block_id"]: StepTransform(r["n_rows"], r["n_rows"], r[name])
                for r in records
            }
            self._row_effects[update] = transforms

    def has_room_for(self, optimizer: Optimizer) -> bool:
        """Return whether one matrix per distinct step of the optimizer fits on the driver."""
        n_matrices = len(self._blocks) * (
            optimizer.epochs + 1 if isinstance(optimizer, MiniBatch) else 1
        )
        size = self.examples.width * (1 + optimizer.has_memory) + 1
        return (
            fits_in_matrix(self.examples.width)
            and 8 * n_matrices * size**2 <= KEPT_BYTES
        )

    def _has_epoch_map(self, optimizer: Optimizer) -> bool:
        """Return whether every epoch of the optimizer is reduced to the same affine map."""
        is_linear = isinstance(
            optimizer, Batch | BlockBatch | LinearOptimizer
        ) and not _is_sequential(optimizer)
        return is_linear and fits_in_matrix(self.examples.width)

    def _is_composed(self, optimizer: Optimizer) -> bool:
        """Return whether the optimizer's per-row updates are composed into maps cached on the driver."""
        return (
            isinstance(optimizer, LinearOptimizer)
            and not optimizer.in_turn
            and self.has_room_for(optimizer)
        )

    def _relay_for(
        self, optimizers: Iterable[Optimizer]
    ) -> AbstractContextManager[SequentialBlockTrainer | None]:
        return (
            block_relay(self.examples)
            if any(map(_is_sequential, optimizers))
            else nullcontext()
        )

    def _sorted_pieces(self, summaries: Mapping[str, Summary]) -> PartitionedExamples:
        n_bytes = len(self._blocks) * sum(
            summary.n_bytes for summary in summaries.values()
        )
        if n_bytes <= MIXED_BLOCK_BYTES:
            return PartitionedExamples.by_key(
                self.examples, ["block_id"], len(self._blocks)
            )
        return PartitionedExamples.by_group(self.examples, ["block_id"])

    def _fit(
        self,
        optimizer: Optimizer,
        sequential_trainer: SequentialBlockTrainer | None,
        start: Model | None,
        until: int | None = None,
    ) -> Fit:
        start = initialize_model(start, optimizer, self.examples.width)
        schedule = self._visits(optimizer, start, until)
        results = self._outcomes(optimizer, sequential_trainer, start, schedule)
        steps = [
            Step(*step, n_rows, n_draws, *split_vector(state, self.examples.width))
            for step, (n_rows, n_draws, state) in zip(schedule, results)
        ]
        if not any(step.n_rows for step in steps) and self.examples.rows.isEmpty():
            raise NoExamplesError()
        return Fit(self.examples.spark, optimizer, len(self._blocks), steps)

    def _outcomes(
        self,
        rule: Optimizer,
        sequential_trainer: SequentialBlockTrainer | None,
        start: Model,
        schedule: list[TrainingStep],
    ) -> Iterable[StepResult]:
        """Run the steps. Only the optimizer determines sequential execution; sizes select among parallel plans."""
        blocks = [step.block_id for step in schedule]
        width = self.examples.width
        if _is_sequential(rule):
            return [
                (n_rows, n_rows, state)
                for n_rows, state in sequential_trainer.run(rule, start.vector, blocks)
            ]
        if isinstance(rule, LinearOptimizer) and not fits_in_matrix(width):
            raise ValueError(
                f"{width} features are too many for parallel {rule.name}: average it, or ask for in_turn"
            )
        if isinstance(rule, Adagrad):
            return [
                (n, n, state)
                for n, state in parareal.run(self.examples, rule, start.vector, blocks)
            ]
        if self.has_room_for(rule):
            return self._apply_maps(rule, start.vector, schedule)
        if self._has_epoch_map(rule):
            return _run_chain_steps(self.chain(rule), start, schedule)
        return self._scan_per_step(rule, start.vector, schedule)

    def _visits(
        self, optimizer: Optimizer, start: Model, until: int | None
    ) -> list[TrainingStep]:
        blocks = (
            [WHOLE_TABLE_BLOCK_ID] if isinstance(optimizer, Batch) else self._blocks
        )
        n_completed = start.epochs * len(blocks) + start.next_block
        last_step = (
            (start.epochs + optimizer.epochs) * len(blocks) if until is None else until
        )
        if last_step <= n_completed:
            raise ValueError(f"the starting model has already taken step {last_step}")
        return [
            TrainingStep(i + 1, i // len(blocks) + 1, blocks[i % len(blocks)])
            for i in range(n_completed, last_step)
        ]

    def _apply_maps(
        self,
        rule: MeanGradientOptimizer | LinearOptimizer,
        state: np.ndarray,
        schedule: list[TrainingStep],
    ) -> Iterator[StepResult]:
        if isinstance(rule, MiniBatch):
            moments = _build_epoch_resamples(rule, schedule).moments(self.examples)
            empty_moments = Moments.empty(self.examples.width)
            transforms = (
                _build_mean_step_transform(
                    rule, moments.get((step.epoch, step.block_id), empty_moments)
                )
                for step in schedule
            )
        else:
            transforms = map(
                self.epoch_effects(rule).get, (step.block_id for step in schedule)
            )
        for transform in transforms:
            state = affine.apply(transform.map, state)
            yield transform.n_rows, transform.n_draws, state

    def _scan_per_step(
        self,
        rule: MeanGradientOptimizer,
        state: np.ndarray,
        schedule: list[TrainingStep],
    ) -> Iterator[StepResult]:
        """Run mean-gradient steps with one scan each, for when the moment matrices are too large to cache."""
        weights, previous_gradient = np.split(state, [self.examples.width])
        for step in schedule:
            examples = self.examples
            if step.block_id != WHOLE_TABLE_BLOCK_ID:
                examples = examples.where(f"block_id = {step.block_id}")
            if isinstance(rule, MiniBatch):
                totals = _build_epoch_resamples(rule, [step]).totals(
                    examples, weights.shape, partial(gradient_sum, weights)
                )
                block_total, sample_total = totals.get(
                    step.block_id, [WeightedTotal(0, np.zeros_like(weights))] * 2
                )
            else:
                block_total = sample_total = gradient_total(examples, weights)
            with np.errstate(all="ignore"):
                mean_gradient = (
                    sample_total.value + (previous_gradient if rule.has_memory else 0.0)
                ) / max(sample_total.count, 1)
                weights, previous_gradient = (
                    weights - rule.rate * mean_gradient,
                    mean_gradient[: len(previous_gradient)],
                )
            yield block_total.count, sample_total.count, np.append(
                weights, previous_gradient
            )


def fit_own_blocks(
    examples: Examples, rule: BlockBatch | LinearOptimizer, start: Model | None = None
) -> DataFrame:
    """Train on any number of blocks with arbitrary IDs, in ascending order, keeping the history on the executors.

    The history has one row per ``epoch`` and non-empty ``block_id``, with ``n_rows``, and the ``weights``
    and ``state`` after the step. Raises the same errors as ``Trainer.fit``.
    """
    width = examples.width
    start = initialize_model(start, rule, examples.width)
    epochs = range(start.epochs + 1, start.epochs + rule.epochs + 1)
    steps_df = AffineMapChain.of(examples, rule).visits(start.vector[None], epochs)
    state_exprs = (
        f"slice(state, 1, {width}) AS weights",
        f"slice(state, {width + 1}, {width}) AS state",
    )
    history_df = checkpoint(
        steps_df.selectExpr("epoch", "block_id", "n_rows", *state_exprs)
    )
    first_row = history_df.orderBy(all_finite("weights"), "epoch", "block_id").first()
    if first_row is None:
        raise NoExamplesError()
    require_finite(
        first_row.weights,
        f"block {first_row.block_id} (epoch {first_row.epoch}) of {rule.name}",
    )
    return history_df


def _is_sequential(rule: Optimizer) -> bool:
    return isinstance(rule, Normalized) or (
        isinstance(rule, PerRowOptimizer) and rule.in_turn
    )


def _run_chain_steps(
    chain: AffineMapChain, start: Model, schedule: list[TrainingStep]
) -> Iterator[StepResult]:
    state, epochs, rows_by_step = (
        start.vector,
        range(schedule[0].epoch, schedule[-1].epoch + 1),
        {},
    )
    segments = [(chain, epochs)]
    if start.next_block:
        segments = [
            (chain.where(f"block_id >= {start.next_block}"), epochs[:1]),
            (chain, epochs[1:]),
        ]
    for segment_chain, segment_epochs in segments:
        if segment_epochs:
            rows_by_step = {
                (row.epoch, row.block_id): row
                for row in segment_chain.visits(state[None], segment_epochs).collect()
            }
        for row in (
            rows_by_step.get((step.epoch, step.block_id))
            for step in schedule
            if step.epoch in segment_epochs
        ):
            n_rows, state = (row.n_rows, np.array(row.state)) if row else (0, state)
            yield n_rows, n_rows, state


def _build_epoch_resamples(
    rule: MiniBatch, schedule: Sequence[TrainingStep]
) -> Resamples:
    """Build one resample per epoch, indexed by epoch number so that a resumed fit never repeats its draws."""
    return Resamples(
        rule.draws_per_row, rule.seed, range(schedule[0].epoch, schedule[-1].epoch + 1)
    )


def _build_mean_step_transform(
    rule: MeanGradientOptimizer, moments: Moments
) -> StepTransform:
    return StepTransform(moments.n_rows, moments.n_draws, moments.step_map(rule))
