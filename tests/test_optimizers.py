"""Tests for each optimizer's known results and for equivalences between optimizers."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from slopewise import (
    Adagrad,
    Batch,
    BlockBatch,
    DivergedError,
    MiniBatch,
    Model,
    Momentum,
    Normalized,
    Sgd,
    Trainer,
    fit_averaged,
    fit_groups,
    from_columns,
    from_pairs,
    linear_table,
)
from slopewise.frames import create_local_df
from slopewise.operators import training
from slopewise.operators.averaging import fit_all_averaged
from slopewise.operators.gradients import gradient_total, row_gradients
from slopewise.plans import relay, summaries
from tests import by_hand
from tests.generated import random_examples

PER_ROW_OPTIMIZERS = [Sgd(0.01), Momentum(0.003), Normalized(0.01), Adagrad(0.1)]
OPTIMIZER_CASES = [
    Batch(0.1, epochs=3),
    Batch(0.1, epochs=3, carry=True),
    BlockBatch(0.1),
    MiniBatch(0.1),
    *PER_ROW_OPTIMIZERS,
]


def fit_model_vector(examples, optimizer, initial_model=None):
    return Trainer(examples).fit(optimizer, initial_model).model.vector.tolist()


@pytest.fixture(scope="module")
def four_rows(spark):
    """Return two blocks of two rows each, with the exact solution (1, 2)."""
    rows = [(0, [1, 0], 1), (1, [0, 1], 2), (2, [1, 1], 3), (3, [1, -1], -1)]
    df = create_local_df(spark, rows, "id bigint, features array<double>, label double")
    return from_pairs(df, 2, key="id").with_blocks(expr("int(id div 2)"), 2)


@pytest.fixture(scope="module")
def noisy(spark):
    return random_examples(spark, n_rows=200, width=3)[0].in_blocks(4)


def test_four_row_fits_match_hand_computed_weights(four_rows):
    expected = {
        Batch(0.1, 1): [0.15, 0.3],
        Batch(0.1, 2): [0.2775, 0.555],
        Batch(0.1, 2, carry=True): [0.315, 0.63],
        BlockBatch(0.1, 1): [0.28, 0.56],
        Sgd(0.1, 1): [0.52, 1.04],
        Momentum(0.1, 1): [1.375, 2.084],
        Normalized(0.1, 1): [0.0999999999, 0.2414213562],
        Adagrad(0.1, 1): [0.1619294674, 0.2096095463],
    }
    for fit in Trainer(four_rows).fit_all(list(expected)):
        assert fit.model.weights == pytest.approx(expected[fit.optimizer], abs=1e-9)
    assert fit_averaged(four_rows, Sgd(0.1, 1)).model.weights == pytest.approx(
        [0.3, 0.6]
    )


# Expected final weights on the linear table for offsets 5 and 1, computed with 200-digit precision.
LINEAR_TABLE_FITS = {
    Batch(): ((2.4828674695, 2.5012405970), (2.4977047145, 2.5014478293)),
    Batch(carry=True): ((2.4828734504, 2.5012463866), (2.4977095630, 2.5014526828)),
    Sgd(): ((2.4673334991, 2.5221355222), (2.4911715484, 2.5083239409)),
    BlockBatch(): ((2.4831823082, 2.5011227996), (2.4977477224, 2.5015037801)),
    Momentum(): ((2.4483198942, 2.5392158652), (2.4746131485, 2.5247964085)),
    Normalized(0.001): ((2.0877683204, 2.1437148298), (2.1138460217, 2.1283210394)),
    Normalized(0.0025): ((2.4856802731, 2.5017168476), (2.4938127953, 2.5051427789)),
    Adagrad(0.0025): ((0.2609399215, 0.2606820320), (0.2609538846, 0.2608986177)),
}


@pytest.mark.parametrize(("column", "offset"), [(0, 5), (1, 1)])
def test_linear_table_fits_match_expected_weights(spark, column, offset):
    examples = from_columns(
        linear_table(spark, offset=offset), ["x1", "x2"], "y", key="i"
    )
    trainer = Trainer(examples.with_blocks(expr("int((i - 1) % 10)"), 10))
    for fit in trainer.fit_all(list(LINEAR_TABLE_FITS)):
        # SGD steps overshoot from row 705 onward, amplifying rounding error by a factor of about 1e8.
        tolerance = 1e-5 if fit.optimizer == Sgd() else 1e-9
        assert fit.model.weights == pytest.approx(
            LINEAR_TABLE_FITS[fit.optimizer][column], abs=tolerance
        )


@pytest.mark.parametrize("rule", OPTIMIZER_CASES, ids=repr)
def test_training_leaves_exact_solution_unchanged(four_rows, rule):
    assert fit_model_vector(four_rows, rule, Model([1.0, 2.0]))[:2] == pytest.approx(
        [1, 2], abs=1e-14
    )


@pytest.mark.parametrize("rule", OPTIMIZER_CASES, ids=repr)
def test_resumed_fit_matches_uninterrupted_fit(noisy, rule):
    trainer = Trainer(noisy)
    full_fit = trainer.fit(rule)
    partial_fit = trainer.fit(rule, until=2)
    resumed_fit = trainer.fit(rule, partial_fit.model, until=len(full_fit.steps))
    assert [step[:5] for step in (*partial_fit.steps, *resumed_fit.steps)] == [
        step[:5] for step in full_fit.steps
    ]
    assert resumed_fit.model.vector == pytest.approx(full_fit.model.vector, rel=1e-12)


def test_fits_are_independent_of_partitioning(noisy, request):
    baseline_fits = Trainer(noisy).fit_all(OPTIMIZER_CASES)
    request.getfixturevalue("as_if_large")
    repartitioned_fits = Trainer(
        noisy.with_rows(noisy.rows.repartition(7, "label"))
    ).fit_all(OPTIMIZER_CASES)
    for baseline, repartitioned in zip(baseline_fits, repartitioned_fits, strict=True):
        assert [step.n_draws for step in baseline.steps] == [
            step.n_draws for step in repartitioned.steps
        ]
        assert baseline.model.vector == pytest.approx(
            repartitioned.model.vector, rel=1e-10
        )


def test_momentum_with_zero_beta_matches_sgd(noisy):
    assert fit_model_vector(noisy, Momentum(0.01, beta=0))[:3] == pytest.approx(
        fit_model_vector(noisy, Sgd(0.01)), rel=1e-12
    )


def test_block_batch_reduces_to_batch_or_sgd_at_extreme_block_sizes(noisy):
    assert fit_model_vector(noisy.in_blocks(1), BlockBatch(0.01)) == pytest.approx(
        fit_model_vector(noisy, Batch(0.01, 3)), rel=1e-12
    )
    assert fit_model_vector(noisy.in_blocks(200), BlockBatch(0.01)) == pytest.approx(
        fit_model_vector(noisy.in_blocks(1), Sgd(0.01))
    )


def test_averaged_and_grouped_fits_match_standard_fit_on_single_block(noisy):
    examples = noisy.in_blocks(1)
    optimizers = [
        replace(opt, epochs=n + 1) for n, opt in enumerate(PER_ROW_OPTIMIZERS)
    ]
    group_weights = dict(
        fit_groups(examples, "block_id", optimizers)
        .select("optimizer", "weights")
        .collect()
    )
    for baseline, averaged in zip(
        Trainer(examples).fit_all(optimizers),
        fit_all_averaged(examples, optimizers),
        strict=True,
    ):
        assert averaged.model.vector == pytest.approx(baseline.model.vector, rel=1e-9)
        assert group_weights[baseline.optimizer.name] == pytest.approx(
            baseline.model.weights, rel=1e-12
        )


def test_switching_optimizer_keeps_weights_and_resets_state(noisy):
    model = Trainer(noisy).fit(Momentum(0.003)).model
    assert fit_model_vector(noisy, Adagrad(), model) == fit_model_vector(
        noisy, Adagrad(), Model(model.weights)
    )


@pytest.mark.parametrize("width", [1, 5, 40])
@pytest.mark.parametrize(
    "matrix_width",
    [0, summaries.MATRIX_WIDTH],
    ids=["without_matrices", "with_matrices"],
)
def test_fits_match_reference_at_any_width(spark, monkeypatch, width, matrix_width):
    monkeypatch.setattr(summaries, "MATRIX_WIDTH", matrix_width)
    examples, rows = random_examples(spark, n_rows=300, width=width)
    updates = {
        BlockBatch(0.01, 2): by_hand.mean_step(0.01),
        Sgd(0.002, 2, in_turn=not matrix_width): by_hand.sgd(0.002),
        Momentum(0.0005, 2, in_turn=not matrix_width): by_hand.momentum(0.0005),
        Normalized(0.01, 2): by_hand.normalized(0.01),
        Adagrad(0.1, 2): by_hand.adagrad(0.1),
    }
    expected = {
        opt: by_hand.visits(rows, update, epochs=2, n_blocks=2)[-1].w
        for opt, update in updates.items()
    }
    expected[Batch(0.01, 2, carry=True)] = by_hand.batch(
        rows, 0.01, epochs=2, carry=True
    )[-1].w
    trainer = Trainer(examples.in_blocks(2))
    for fit in trainer.fit_all(list(expected)):
        assert fit.model.weights == pytest.approx(expected[fit.optimizer], rel=1e-9)
    assert trainer.loss([0.5] * width) == pytest.approx(
        by_hand.mse(rows, [0.5] * width)
    )


@pytest.mark.parametrize("rule", [Sgd(), Momentum()])
def test_sequential_training_requires_opt_in(noisy, monkeypatch, no_relay, rule):
    monkeypatch.setattr(summaries, "MATRIX_WIDTH", 0)
    with pytest.raises(ValueError, match="ask for in_turn"):
        Trainer(noisy).fit(rule)


def test_adagrad_stays_parallel_alongside_sequential_optimizer(four_rows, monkeypatch):
    sequential_optimizers = []
    run = relay.SequentialBlockTrainer.run
    monkeypatch.setattr(
        relay.SequentialBlockTrainer,
        "run",
        lambda *args: sequential_optimizers.append(args[1]) or run(*args),
    )
    Trainer(four_rows).fit_all([Normalized(epochs=1), Adagrad(epochs=1)])
    assert sequential_optimizers == [Normalized(epochs=1)]


def test_mini_batch_sampling_matches_with_and_without_matrices(noisy, monkeypatch):
    optimizer = MiniBatch(0.1, epochs=2, draws_per_row=0.3)
    examples = noisy.in_blocks(2)
    vector_from_moments = fit_model_vector(examples, optimizer)
    assert fit_model_vector(examples, replace(optimizer, seed=1)) != pytest.approx(
        vector_from_moments
    )
    monkeypatch.setattr(summaries, "MATRIX_WIDTH", 0)
    assert fit_model_vector(examples, optimizer) == pytest.approx(
        vector_from_moments, rel=1e-12
    )


def test_trainer_over_memory_budget_gives_same_fit_without_collecting_matrices(
    noisy, monkeypatch, no_relay
):
    examples = noisy.in_blocks(2)
    optimizers = [Batch(0.1, 2), BlockBatch(0.1, 1), Momentum(0.003, 2)]
    expected_fits = Trainer(examples).fit_all(optimizers)
    monkeypatch.setattr(training, "KEPT_BYTES", 100)
    monkeypatch.delattr(training, "GroupMoments")
    monkeypatch.delattr(training, "UpdateMap")
    for fit, expected_fit in zip(
        Trainer(examples).fit_all(optimizers), expected_fits, strict=True
    ):
        assert fit.model.vector == pytest.approx(expected_fit.model.vector, rel=1e-10)


@pytest.mark.parametrize("width", [3, 40])
def test_gradients_match_finite_differences(spark, width):
    examples, rows = random_examples(spark, n_rows=50, width=width)
    weights = np.linspace(-1, 1, width)
    expected = [
        (by_hand.mse(rows, weights + h) - by_hand.mse(rows, weights - h)) / 2e-3
        for h in 1e-3 * np.eye(width)
    ]
    total = gradient_total(examples, weights)
    assert total.value / total.count == pytest.approx(expected)
    assert np.mean(
        [row.gradient for row in row_gradients(examples, weights).collect()], axis=0
    ) == pytest.approx(expected)


def test_divergence_error_reports_step(four_rows):
    with pytest.raises(DivergedError, match=r"step 2 \(epoch 1\) of block_batch"):
        Trainer(four_rows).fit(BlockBatch(1e200))
    with pytest.raises(DivergedError, match="epoch 1 of averaged adagrad"):
        fit_averaged(four_rows, Adagrad(1e308))


@pytest.mark.parametrize(
    ("rule", "settings"),
    [
        (Sgd, {"rate": 0}),
        (Sgd, {"rate": math.nan}),
        (Batch, {"epochs": 0}),
        (Momentum, {"beta": 1}),
        (MiniBatch, {"draws_per_row": -1}),
        (Adagrad, {"eps": 0}),
    ],
)
def test_rejects_invalid_hyperparameters(rule, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        rule(**settings)


@pytest.mark.parametrize(
    "start", [Model([1.0]), Model([1.0, math.nan]), Model([1.0, 2.0], [0.0])]
)
def test_rejects_invalid_initial_model(four_rows, start):
    with pytest.raises(ValueError, match="starting model"):
        Trainer(four_rows).fit(Momentum(), start)
