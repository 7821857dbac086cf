"""Fits stay parallel and match the row-by-row reference when block update maps are too many or too large to collect."""

import numpy as np
import pytest

from slopewise import BlockBatch, Momentum, Sgd, Trainer, fit_averaged
from slopewise.frames import create_local_df
from slopewise.operators import training
from slopewise.operators.resuming import resume_from_states
from slopewise.operators.tuning import cross_validate, sweep
from tests import by_hand
from tests.generated import random_examples
from tests.helpers import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("no_relay")


@pytest.mark.parametrize(
    ("rule", "update", "n_blocks"),
    [
        (Momentum(1e-5, 2), by_hand.momentum(1e-5), 64),
        (Sgd(1e-4, 2), by_hand.sgd(1e-4), 256),
    ],
    ids=["momentum", "sgd"],
)
def test_wide_vectors_in_many_blocks_match_reference(spark, rule, update, n_blocks):
    examples, rows = random_examples(spark, n_rows=300, width=512)
    trainer = Trainer(examples.in_blocks(n_blocks))
    assert not trainer.has_room_for(rule)
    expected_steps = by_hand.visits(rows, update, epochs=2, n_blocks=n_blocks)
    weights = [step.weights for step in trainer.fit(rule).steps]
    assert np.allclose(
        weights, [step.w for step in expected_steps], rtol=1e-9, atol=1e-12
    )
    _, _, averaged_weights, _ = by_hand.averaged(
        rows, update, lambda key: key % n_blocks, epochs=2
    )[-1]
    assert fit_averaged(trainer.examples, rule).model.weights == pytest.approx(
        averaged_weights, rel=1e-9
    )


def test_resumes_mid_epoch_with_empty_blocks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(training, "KEPT_BYTES", 0)
    examples, rows = random_examples(spark, n_rows=500, width=3)
    trainer = Trainer(examples.in_blocks(30).where("id % 5 > 0"))
    optimizer = Momentum(0.001)
    partial_fit = trainer.fit(optimizer, until=41)
    steps = [
        *partial_fit.steps,
        *trainer.fit(Momentum(0.001, epochs=2), partial_fit.model).steps,
    ]
    expected_steps = by_hand.visits(
        [row for row in rows if row.key % 5], by_hand.momentum(0.001), n_blocks=30
    )
    assert [step[:4] for step in steps] == [step[:4] for step in expected_steps]
    assert np.allclose(
        [step[-2:] for step in steps],
        [step[-2:] for step in expected_steps],
        rtol=1e-9,
        atol=1e-12,
    )


def test_sweep_cross_validation_and_resume_work_with_zero_memory_budget(
    spark, monkeypatch
):
    examples = random_examples(spark, n_rows=200, width=2)[0].in_blocks(3)
    optimizer = Momentum(0.001, 2)
    saved_states = [("a", [1.0, 2.0], None), ("b", [0.0, 1.0], [0.1, 0.0])]
    states_df = create_local_df(
        spark,
        saved_states,
        "name string, weights array<double>, velocity array<double>",
    )

    def compute_results():
        trials = [
            (*trial.weights, trial.mse)
            for trial in sweep(examples, [optimizer, BlockBatch(0.1)])
        ]
        return (
            trials,
            cross_validate(examples, optimizer),
            resume_from_states(examples, optimizer, states_df, "name"),
        )

    expected_trials, *expected_dfs = compute_results()
    monkeypatch.setattr(training, "KEPT_BYTES", 0)
    actual_trials, *actual_dfs = compute_results()
    assert np.allclose(actual_trials, expected_trials, rtol=1e-9)
    for actual_df, expected_df in zip(actual_dfs, expected_dfs):
        assert_rows(actual_df, collect_rows(expected_df))
