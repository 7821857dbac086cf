"""Small test cases with hand-computed results for jobs that are otherwise only checked against reference SQL."""

from datetime import timedelta

import pytest

from slopewise.jobs import blocking, evaluation, per_source, streams, vectors
from tests.awkward import START
from tests.helpers import add_file, assert_rows

HOUR = timedelta(hours=1)


@pytest.fixture
def points(tmp_path):
    """Write points and models. Source 1 has weights (1, 0) at START and (0, 2) an hour later; source 2 has no model."""
    columns = ("point_id", "source_id", "observed_at", "x1", "x2", "y")
    rows = [
        (10, 1, START - HOUR, 2.0, 1.0, 4.0),
        (20, 1, START, 2.0, 2.0, 9.0),
        (20, 1, START, 2.0, 2.0, 9.0),
        (31, 1, START + HOUR, 4.0, 3.0, 4.0),
        (-9, 1, START + HOUR, 0.0, 1.0, 1.0),
        (52, 2, START, 2.0, 0.0, 3.0),
        (63, 1, START + HOUR, 1.0, 5.0, None),
    ]
    add_file(
        tmp_path,
        "flat_points",
        [dict(zip(columns, row), loaded_at=START) for row in rows],
    )
    models = [
        (7, START, [1.0, 0.0]),
        (8, START + HOUR, [0.0, 2.0]),
        (9, START + 2 * HOUR, [1.0]),
    ]
    model_rows = [
        dict(zip(("model_id", "saved_at", "weights"), model), source_id=1)
        for model in models
    ]
    return add_file(tmp_path, "source_models", model_rows)


def test_predict_as_of(spark, points):
    scored = [
        (20, 7, 2.0, -7.0),
        (20, 7, 2.0, -7.0),
        (31, 8, 6.0, 2.0),
        (-9, 8, 2.0, 1.0),
        (63, 8, 10.0, None),
    ]
    assert_rows(
        per_source.predict_as_of(spark, points),
        [(10, None, None, None), (52, None, None, None), *scored],
    )


def test_stream_predict(spark, points):
    scored = [
        (10, 8, 2.0),
        (20, 8, 4.0),
        (20, 8, 4.0),
        (31, 8, 6.0),
        (-9, 8, 2.0),
        (63, 8, 10.0),
    ]
    assert_rows(streams.stream_predict(spark, points), [*scored, (52, None, None)])


def test_worst_residuals(spark, points):
    expected = [(1, 1, 20, 8, -5.0), (1, 2, 10, 8, -2.0), (1, 3, 31, 8, 2.0)]
    assert_rows(per_source.worst_residuals(spark, points), expected)


def test_stream_loss_windows(spark, points):
    # With the deployed weights (1.5, 2), the errors per window are [1], [-2, 0] and [8, 1].
    expected = [
        (START - HOUR, 1, 1.0, 4.0, 2.0),
        (START, 2, 2.0, -4.0, -4.0),
        (START + HOUR, 2, 32.5, 32.0, 25.0),
    ]
    assert_rows(streams.stream_loss_windows(spark, points), expected)


def test_block_counts(spark, points):
    nonzero_counts = [(0, 3, 3), (1, 2, 2), (2, 1, 1), (3, 1, 0), (-1, 7, 6)]
    assert_rows(
        blocking.block_counts(spark, points),
        [*nonzero_counts, *((block, 0, 0) for block in range(4, 10))],
    )


def test_vec_normalize(spark, tmp_path):
    operands = [[3.0, -4.0], [0.0, 0.0], [1e-4], []]
    data = add_file(
        tmp_path,
        "vector_operands",
        [{"operand_id": i, "left_vec": v} for i, v in enumerate(operands)],
    )
    expected = [
        (0, 5.000000001, [0.6, -0.8]),
        (1, 1e-4, [0.0, 0.0]),
        (2, 2**0.5 * 1e-4, [0.5**0.5]),
        (3, 1e-4, []),
    ]
    assert_rows(vectors.vec_normalize(spark, data), expected)


def test_score_start_states(spark, tmp_path):
    def make_vector(first_value):
        return [first_value] + [0.0] * 7

    pairs = [
        {"pair_id": key, "features": make_vector(x), "label": y}
        for key, x, y in [(1, 1.0, 2.0), (2, 3.0, 6.0)]
    ]
    states = [
        {"state_id": key, "weights": make_vector(w)}
        for key, w in enumerate([1.0, 2.0, 3.0, 0.0])
    ]
    data = add_file(add_file(tmp_path, "labelled_pairs", pairs), "start_states", states)
    scores = evaluation.score_start_states(spark, data).select(
        "state_id", "mse", "mae", "max_error", "loss_rank"
    )
    assert_rows(
        scores,
        [
            (0, 5.0, 2.0, 3.0, 2),
            (1, 0.0, 0.0, 0.0, 1),
            (2, 5.0, 2.0, 3.0, 2),
            (3, 20.0, 4.0, 6.0, 4),
        ],
    )
