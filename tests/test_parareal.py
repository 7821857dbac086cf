"""Tests that parallel (Parareal) Adagrad matches the row-by-row reference implementation."""

import numpy as np
import pytest

from slopewise import (
    Adagrad,
    Batch,
    DivergedError,
    NoExamplesError,
    Trainer,
    from_pairs,
)
from slopewise.frames import create_local_df
from slopewise.jobs.inputs import pair_examples
from slopewise.plans import parareal
from tests import by_hand
from tests.generated import random_examples


@pytest.fixture(autouse=True)
def short_stretches(monkeypatch, no_relay):
    monkeypatch.setattr(parareal, "STRETCHES_PER_TASK", 10)
    monkeypatch.setattr(parareal, "CHUNK_ROWS", 16)
    monkeypatch.setattr(parareal, "HEAD_ROWS", 500)


def assert_same_steps(steps, expected_steps):
    assert [step[:4] for step in steps] == [step[:4] for step in expected_steps]
    expected = np.array([[*step.w, *step.memory] for step in expected_steps])
    assert np.array([[*step.weights, *step.state] for step in steps]) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_resumes_mid_epoch_with_more_epochs_than_one_pass_covers(spark, caplog):
    examples, rows = random_examples(spark, n_rows=6000, width=4)
    trainer = Trainer(examples.in_blocks(3))
    optimizer = Adagrad(epochs=5)
    partial_fit = trainer.fit(optimizer, until=2)
    steps = [*partial_fit.steps, *trainer.fit(optimizer, partial_fit.model).steps]
    assert_same_steps(
        steps, by_hand.visits(rows, by_hand.adagrad(), epochs=5, n_blocks=3)
    )
    assert "slow to settle" not in caplog.text


def test_handles_duplicates_empty_block_and_all_zero_feature(
    spark, awkward_dir, as_if_large, caplog
):
    fit = Trainer(pair_examples(spark, awkward_dir).in_blocks()).fit(Adagrad(0.01))
    assert_same_steps(
        fit.steps, by_hand.visits(by_hand.pairs(awkward_dir), by_hand.adagrad(0.01))
    )
    assert "slow to settle" not in caplog.text


def test_slow_convergence_is_logged_and_fit_still_matches_reference(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(parareal, "MANY_PASSES", 2)
    examples, rows = random_examples(spark, n_rows=1000, width=2)
    fit = Trainer(examples.in_blocks(2)).fit(Adagrad())
    assert_same_steps(fit.steps, by_hand.visits(rows, by_hand.adagrad(), n_blocks=2))
    assert "slow to settle" in caplog.text


@pytest.mark.parametrize(("n_rows", "width"), [(1, 1), (3, 2), (400, 17), (40, 1100)])
def test_runs_in_parallel_alongside_other_optimizers_for_any_input_shape(
    spark, n_rows, width
):
    examples, rows = random_examples(spark, n_rows, width)
    fit, _ = Trainer(examples.in_blocks(2)).fit_all([Adagrad(0.01, epochs=2), Batch()])
    assert_same_steps(
        fit.steps, by_hand.visits(rows, by_hand.adagrad(0.01), epochs=2, n_blocks=2)
    )


def test_weights_stay_finite_when_gradient_accumulator_overflows(spark):
    rows = [by_hand.Example(key, [1.0, key % 5], key % 3, {}) for key in range(100)]
    rows[61] = rows[61]._replace(x=[1e100, 0.0])
    df = create_local_df(
        spark,
        [row[:3] for row in rows],
        "id bigint, features array<double>, label double",
    )
    fit = Trainer(from_pairs(df, 2, key="id").in_blocks(2)).fit(Adagrad())
    assert_same_steps(fit.steps, by_hand.visits(rows, by_hand.adagrad(), n_blocks=2))
    assert fit.model.state[0] == np.inf


def test_divergence_and_empty_input_raise_standard_errors(spark):
    examples = random_examples(spark, n_rows=1000, width=2)[0].in_blocks(2)
    with pytest.raises(DivergedError, match="step 1 "):
        Trainer(examples).fit(Adagrad(1e308))
    with pytest.raises(NoExamplesError):
        Trainer(examples.where("id < 0")).fit(Adagrad())
