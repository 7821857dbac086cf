"""Check task-level summaries against reference loop implementations. These tests need no Spark session."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.operators.diagnostics import least_squares
from slopewise.plans import affine
from slopewise.plans.runs import Runs, reduce_runs
from slopewise.plans.summaries import LossFactor, UpdateMap, squared_error

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
run_lengths = st.lists(st.integers(1, 300), min_size=1, max_size=5).map(np.array)
widths = st.sampled_from([1, 2, 8, 17, 40])


def random_runs(lengths, width):
    return Runs(
        np.random.default_rng(lengths).normal(size=(lengths.sum(), width + 1)), lengths
    )


def reference_row_updates(rows, weights, velocity, learning_rate, beta):
    sse = 0.0
    for row in rows:
        error = row[:-1] @ weights - row[-1]
        velocity = beta * velocity + learning_rate * 2 * error * row[:-1]
        weights, sse = weights - velocity, sse + error**2
    return np.append(weights, velocity), sse


@deterministic_settings
@given(run_lengths, widths, st.sampled_from([None, 0.0, 0.9]))
def test_update_maps_match_reference_for_any_partitioning(lengths, width, beta):
    runs = random_runs(lengths, width)
    summary = UpdateMap(width, 0.01 / width, beta, scored=True)
    initial = np.linspace(-1, 1, 2 * width)
    affine_map, loss_factor = summary.split(reduce(summary.combine, summary.of(runs)))
    state, sse = reference_row_updates(
        runs.values, initial[:width], initial[width:], summary.rate, beta or 0.0
    )
    assert affine.apply(affine_map, initial[: summary.size]) == pytest.approx(
        state[: summary.size], rel=1e-9, abs=1e-12
    )
    assert squared_error(loss_factor, initial[: summary.size]) == pytest.approx(
        sse, rel=1e-9
    )


@deterministic_settings
@given(run_lengths, widths)
def test_loss_factors_match_per_run_and_total_squared_error(lengths, width):
    runs = random_runs(lengths, width)
    summary = LossFactor(width)
    weights = np.linspace(-1, 1, width)
    expected = [np.square(run[:, :-1] @ weights - run[:, -1]).sum() for run in runs]
    assert squared_error(summary.of(runs), weights) == pytest.approx(expected, rel=1e-9)
    assert squared_error(
        reduce(summary.combine, summary.of(runs)), weights
    ) == pytest.approx(sum(expected), rel=1e-9)


@deterministic_settings
@given(st.lists(st.text("abc", min_size=1), min_size=1))
def test_reduce_runs_preserves_order(words):
    letters = np.array(list("".join(words)), dtype=object)
    lengths = np.array([len(word) for word in words])
    assert reduce_runs(letters, lengths, np.add).tolist() == words


@pytest.mark.parametrize("times", [0, 1, 2, 7, 1000])
def test_apply_repeatedly_matches_sequential_application(times):
    affine_map = np.array([[0.9, 0.1, 1.0], [-0.2, 0.99, 0.5]])
    state = np.array([3.0, -1.0])
    expected = reduce(lambda acc, _: affine.apply(affine_map, acc), range(times), state)
    assert affine.apply_repeatedly(affine_map, state, times) == pytest.approx(expected)


def test_overflowed_coefficient_is_ignored_for_zero_state_component():
    affine_map = np.array([[np.inf, 0.0, 1.0], [0.0, 0.5, 0.0]])
    assert affine.apply(affine_map, np.array([0.0, 4.0])).tolist() == [1.0, 2.0]


def test_least_squares_returns_minimum_norm_solution_and_keeps_small_scale_features():
    a, b = np.random.default_rng(0).normal(size=(2, 50))
    rows = np.column_stack([a, 2 * a, 1e-14 * b, 5 * a + b])
    (loss_factor,) = LossFactor(3).of(Runs(rows, np.array([50])))
    assert squared_error(loss_factor, least_squares(loss_factor)) < 1e-20
    assert least_squares(loss_factor) == pytest.approx([1, 2, 1e14])
