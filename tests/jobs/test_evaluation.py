import numpy as np
import pytest

from slopewise import NoExamplesError, OutputFolder, load_model
from slopewise.jobs import evaluation
from slopewise.operators import diagnostics
from tests import by_hand
from tests.by_hand import enumerate_coords
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    assert_schema,
    assert_table,
    read_rows,
    collect_rows,
)


def test_predict(spark, data, tmp_path):
    w = by_hand.visits(by_hand.pairs(data), by_hand.mean_step())[-1].w
    expected = []
    for row in read_rows(data, "labelled_pairs"):
        prediction = (
            by_hand.dot(row["features"], w)
            if by_hand.is_vector(row["features"], 8)
            else None
        )
        residual = (
            prediction - row["label"]
            if by_hand.is_vector([prediction, row["label"]], 2)
            else None
        )
        expected.append((row["pair_id"], prediction, residual))
    result = evaluation.predict(spark, data, str(tmp_path))
    assert_table(
        result,
        "pair_id bigint, prediction double, residual double",
        expected,
        tiny=1e-10,
    )
    assert load_model(
        OutputFolder(spark, str(tmp_path)), "block_batch"
    ).weights == pytest.approx(w)


def test_score_start_states(spark, data):
    schema = "state_id bigint, mse double, mae double, max_error double, loss_rank int"
    assert_matches_sql(
        evaluation.score_start_states(spark, data),
        schema,
        data,
        evaluation.STATE_SCORES_SQL,
    )


def test_progressive_loss(spark, data):
    examples = by_hand.sort_by_load_time(by_hand.points(data))
    w = [0.0, 0.0]
    expected = []
    for day, rows in by_hand.group_examples(
        examples, lambda e: e.row["loaded_at"].date()
    ).items():
        w, mse = by_hand.train_online(rows, w)
        expected.append((day, len(rows), mse, *w))
    schema = "load_day date, n_rows bigint, mse double, w1 double, w2 double"
    assert_table(evaluation.progressive_loss(spark, data), schema, expected)


def test_cross_validate_blocks(spark, data):
    examples, expected = by_hand.pairs(data), []
    for fold in range(10):
        train, test = (
            [e for e in examples if (e.key % 10 == fold) == is_test]
            for is_test in (False, True)
        )
        w = by_hand.visits(train, by_hand.mean_step())[-1].w
        expected.append(
            (fold, len(train), len(test), by_hand.mse(train, w), by_hand.mse(test, w))
        )
    schema = (
        "fold int, n_train bigint, n_test bigint, train_mse double, test_mse double"
    )
    assert_table(evaluation.cross_validate_blocks(spark, data), schema, expected)


def test_gap_to_optimum(spark, data):
    examples = by_hand.pairs(data)
    optimal_w = np.linalg.lstsq(*by_hand.to_arrays(examples))[0]
    descent_w = by_hand.visits(examples, by_hand.mean_step())[-1].w
    losses = by_hand.mse(examples, optimal_w), by_hand.mse(examples, descent_w)
    schema = "coord int, optimum_weight double, descent_weight double, optimum_mse double, descent_mse double"
    expected = [(*row, *losses) for row in enumerate_coords(optimal_w, descent_w)]
    assert_table(evaluation.gap_to_optimum(spark, data), schema, expected)


def test_bootstrap_weights(spark, data):
    result = evaluation.bootstrap_weights(spark, data)
    examples = by_hand.pairs(data)
    assert_schema(result, "coord int, weight double, std_error double")
    assert_rows(
        result.drop("std_error"), enumerate_coords(by_hand.batch(examples)[-1].w)
    )
    x, y = by_hand.to_arrays(examples)
    draws = np.random.default_rng(1).poisson(1.0, (500, len(y)))
    bootstrap_w = np.zeros((len(draws), 8))
    for _ in range(10):
        bootstrap_w -= (
            1e-6
            * 2
            * (draws * (bootstrap_w @ x.T - y))
            @ x
            / draws.sum(axis=1, keepdims=True)
        )
    assert [row[2] for row in sorted(collect_rows(result))] == pytest.approx(
        bootstrap_w.std(axis=0), rel=0.3
    )


def test_step_size_limits(spark, data):
    loaders = {
        "flat_points": by_hand.points,
        "labelled_pairs": by_hand.pairs,
        "wide_pairs": by_hand.wide,
    }
    expected = []
    for name, load in loaders.items():
        x, _ = by_hand.to_arrays(load(data))
        singular = np.linalg.svd(x, compute_uv=False)
        sq_norms = (x * x).sum(axis=1)
        full_rank = len(x) >= x.shape[1] and singular[-1] ** 2 > 1e-8 * singular[0] ** 2
        condition = (singular[0] / singular[-1]) ** 2 if full_rank else None
        expected.append(
            (
                name,
                len(x),
                len(x) / singular[0] ** 2,
                condition,
                1 / max(sq_norms),
                sum(sq_norms > 1e6),
            )
        )
    schema = (
        "table_name string, n_rows bigint, max_batch_rate double, condition_number double, "
        "max_row_rate double, n_overshooting bigint"
    )
    assert_table(evaluation.step_size_limits(spark, data), schema, expected)


def test_reports_null_metrics_when_no_valid_rows(spark, unusable_dir):
    assert_rows(
        evaluation.cross_validate_blocks(spark, unusable_dir),
        [(f, 0, 0, None, None) for f in range(10)],
    )
    assert {
        row[1:]
        for row in collect_rows(evaluation.step_size_limits(spark, unusable_dir))
    } == {(0, None, None, None, 0)}


@pytest.mark.parametrize(
    "job",
    [
        evaluation.predict,
        evaluation.score_start_states,
        evaluation.progressive_loss,
        evaluation.gap_to_optimum,
        evaluation.bootstrap_weights,
    ],
)
def test_raises_when_no_valid_rows(spark, unusable_dir, job):
    with pytest.raises(NoExamplesError):
        job(spark, unusable_dir)


def test_gap_to_optimum_raises_when_descent_outperforms_least_squares(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        diagnostics, "least_squares", lambda factor: np.zeros(len(factor) - 1)
    )
    with pytest.raises(ArithmeticError, match="least squares"):
        evaluation.gap_to_optimum(spark, sample_dir)
