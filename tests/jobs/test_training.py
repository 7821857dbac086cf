import logging
import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from slopewise import (
    Adagrad,
    DivergedError,
    NoExamplesError,
    OutputFolder,
    load_model,
    train,
)
from slopewise.jobs import training
from slopewise.jobs.inputs import pair_examples
from tests import by_hand
from tests.by_hand import enumerate_coords
from tests.helpers import add_file, assert_schema, assert_table, read_rows, collect_rows

STEP_SCHEMA = "epoch int, block_id int, n_rows bigint"


def test_fit_revenue(spark, data):
    expected = [
        (s.epoch, *s.w)
        for s in by_hand.batch(by_hand.read_revenue_examples(data), rate=0.5)
    ]
    assert_table(
        training.fit_revenue(spark, data),
        "epoch int, w0 double, w1 double, w2 double",
        expected,
    )


def test_fit_batch(spark, data):
    expected = [
        (s.epoch, j, s.n_rows, w)
        for s in by_hand.batch(by_hand.pairs(data))
        for j, w in enumerate_coords(s.w)
    ]
    assert_table(
        training.fit_batch(spark, data),
        "epoch int, coord int, n_rows bigint, weight double",
        expected,
    )


def test_fit_sgd(spark, data):
    history = by_hand.visits(by_hand.pairs(data), by_hand.sgd())
    expected = [
        (s.step, j, s.epoch, s.block, s.n_rows, w)
        for s in history
        for j, w in enumerate_coords(s.w)
    ]
    assert_table(
        training.fit_sgd(spark, data),
        f"step int, coord int, {STEP_SCHEMA}, weight double",
        expected,
    )


def test_fit_block_batch(spark, data):
    expected = [
        (*s[:4], *s.w)
        for s in by_hand.visits(by_hand.points(data), by_hand.mean_step())
    ]
    assert_table(
        training.fit_block_batch(spark, data),
        f"step int, {STEP_SCHEMA}, w1 double, w2 double",
        expected,
    )


def test_fit_momentum(spark, data):
    expected = [
        (*s[:4], *s.w, *s.memory)
        for s in by_hand.visits(by_hand.points(data), by_hand.momentum())
    ]
    schema = f"step int, {STEP_SCHEMA}, w1 double, w2 double, v1 double, v2 double"
    assert_table(training.fit_momentum(spark, data), schema, expected)


def test_fit_normalized_matches_reference_exactly(spark, data):
    history = by_hand.visits(by_hand.pairs(data), by_hand.normalized())
    expected = [
        (s.step, j, s.epoch, s.block, s.n_rows, w)
        for s in history
        for j, w in enumerate_coords(s.w)
    ]
    schema = f"step int, coord int, {STEP_SCHEMA}, weight double"
    assert_table(training.fit_normalized(spark, data), schema, expected, rel=0, tiny=0)


def test_parallel_adagrad_matches_reference_within_tolerance(spark, data, no_relay):
    history = by_hand.visits(by_hand.pairs(data), by_hand.adagrad())
    expected = [
        (s.step, j, *s[1:4], w, h)
        for s in history
        for j, w, h in enumerate_coords(s.w, s.memory)
    ]
    schema = f"step int, coord int, {STEP_SCHEMA}, weight double, accumulator double"
    assert_table(
        training.fit_adagrad(spark, data), schema, expected, rel=1e-11, tiny=1e-13
    )


def test_sequential_adagrad_matches_reference_exactly(spark, data):
    history = by_hand.visits(by_hand.pairs(data), by_hand.adagrad())
    fit = train(pair_examples(spark, data).in_blocks(), Adagrad(in_turn=True))
    assert [step[-2:] for step in fit.steps] == [
        (tuple(ref_step.w), tuple(ref_step.memory)) for ref_step in history
    ]


def test_fit_minibatch(spark, data):
    result = training.fit_minibatch(spark, data)
    assert_schema(
        result, f"step int, coord int, {STEP_SCHEMA}, n_draws bigint, weight double"
    )
    rows = sorted(collect_rows(result))
    examples = by_hand.pairs(data)
    steps = [(step, *metadata) for step, coord, *metadata, _ in rows if coord == 1]
    assert [step[:4] for step in steps] == [
        s[:4] for s in by_hand.visits(examples, by_hand.mean_step())
    ]
    assert all(
        abs(n_draws - 30 * n) <= 7 * math.sqrt(30 * n) for *_, n, n_draws in steps
    )
    sample_sizes = [step[-1] for step in steps]
    assert sample_sizes[:10] != sample_sizes[10:20] != sample_sizes[20:]
    by_hand.assert_sampled_steps(
        examples, np.reshape([row[-1] for row in rows], (30, 8)), sample_sizes
    )


def test_fit_minibatch_subsample(spark, data):
    result = training.fit_minibatch_subsample(spark, data)
    assert_schema(
        result, f"step int, {STEP_SCHEMA}, n_draws bigint, w1 double, w2 double"
    )
    rows = sorted(collect_rows(result))
    examples = by_hand.points(data)
    assert [row[:4] for row in rows] == [
        s[:4] for s in by_hand.visits(examples, by_hand.mean_step())
    ]
    assert all(
        abs(row[4] - 0.3 * row[3]) <= 4 + 7 * math.sqrt(0.3 * row[3]) for row in rows
    )
    sample_sizes = [row[4] for row in rows]
    assert sample_sizes[:10] != sample_sizes[10:20] != sample_sizes[20:]
    by_hand.assert_sampled_steps(
        examples, [row[5:] for row in rows], sample_sizes, sigmas=10
    )


def test_fit_keyed_pairs(spark, data, tmp_path, no_relay):
    blocks, w, expected = by_hand.group_by_source(by_hand.pairs(data)), [0.0] * 8, []
    for epoch, (block, rows) in product((1, 2, 3), blocks.items()):
        w, _ = by_hand.sgd()(rows, w, None)
        expected += [
            (epoch, block, j, len(rows), rows[0].key, rows[-1].key, weight)
            for j, weight in enumerate_coords(w)
        ]
    schema = "epoch int, block_id bigint, coord int, n_rows bigint, first_id bigint, last_id bigint, weight double"
    assert_table(training.fit_keyed_pairs(spark, data, str(tmp_path)), schema, expected)
    n_rejected = OutputFolder(spark, str(tmp_path)).table("rejected").read().count()
    assert n_rejected == len(read_rows(data, "labelled_pairs")) - sum(
        map(len, blocks.values())
    )


def test_fit_sparse_categories(spark, data):
    customer_by_order = {
        row["o_orderkey"]: row["o_custkey"] for row in read_rows(data, "orders")
    }
    rows = []
    for item in read_rows(data, "lineitem"):
        order, part, supplier, price, discount = item.values()
        if by_hand.is_vector((price, discount), 2):
            ids = {
                "bias": 0,
                "part": part,
                "supplier": supplier,
                "customer": customer_by_order.get(order),
            }
            rows.append(
                (
                    [pair for pair in ids.items() if pair[1] is not None],
                    price * (1 - discount) / 100_000,
                )
            )
    weights = defaultdict(float)
    accumulators = defaultdict(float)

    def compute_feature_errors():
        errors_by_feature = defaultdict(list)
        for features, label in rows:
            for feature in features:
                errors_by_feature[feature].append(
                    sum(weights[key] for key in features) - label
                )
        return errors_by_feature.items()

    for _ in range(10):
        for feature, errors in compute_feature_errors():
            accumulators[feature] += (2 * sum(errors)) ** 2
            weights[feature] -= (
                0.1 * 2 * sum(errors) / math.sqrt(accumulators[feature] + 1e-8)
            )
    expected = [
        (*feature, len(errors), weights[feature], np.mean(np.square(errors)))
        for feature, errors in compute_feature_errors()
    ]
    schema = "kind string, feature_id bigint, n_rows bigint, weight double, mse double"
    assert_table(training.fit_sparse_categories(spark, data), schema, expected)


def test_fit_keyed_pairs_divergence_error_includes_block(spark, tmp_path):
    rows = [
        {"pair_id": i, "source_id": min(i, 5), "features": [1e6] * 8, "label": 1.0}
        for i in range(99)
    ]
    with pytest.raises(DivergedError, match=r"block 5 \(epoch 1\) of sgd"):
        training.fit_keyed_pairs(spark, add_file(tmp_path, "labelled_pairs", rows))


def test_fit_sgd_unkeyed_uses_every_row_and_fits_well(spark, data):
    result = training.fit_sgd_unkeyed(spark, data)
    assert_schema(result, f"step int, {STEP_SCHEMA}, w0 double, w1 double, w2 double")
    rows = sorted(collect_rows(result))
    examples = by_hand.read_revenue_examples(data)
    block_sizes = [row[3] for row in rows[:10]]
    assert (
        len(rows) == 30
        and sum(block_sizes) == len(examples)
        and max(block_sizes) - min(block_sizes) <= 3
    )
    assert by_hand.mse(examples, rows[-1][4:]) < 0.002 * by_hand.mse(
        examples, [0, 0, 0]
    )


def test_fit_wide_batch(spark, data):
    last_step = by_hand.batch(by_hand.wide(data))[-1]
    expected = [(j, last_step.n_rows, w) for j, w in enumerate_coords(last_step.w)]
    assert_table(
        training.fit_wide_batch(spark, data),
        "coord int, n_rows bigint, weight double",
        expected,
    )


def test_fit_wide_sgd(spark, data):
    history = by_hand.visits(by_hand.wide(data), by_hand.sgd())
    expected = [
        (s.epoch, j, w)
        for s in history
        if s.block == 9
        for j, w in enumerate_coords(s.w)
    ]
    assert_table(
        training.fit_wide_sgd(spark, data),
        "epoch int, coord int, weight double",
        expected,
    )


def test_fit_averaged(spark, data):
    history = by_hand.averaged(by_hand.pairs(data), by_hand.sgd(), lambda key: key % 10)
    expected = [
        (epoch, j, n, weight)
        for epoch, n, w, _ in history
        for j, weight in enumerate_coords(w)
    ]
    schema = "epoch int, coord int, n_blocks bigint, weight double"
    assert_table(training.fit_averaged(spark, data), schema, expected)


def test_fit_averaged_momentum(spark, data):
    history = by_hand.averaged(
        by_hand.points(data), by_hand.momentum(), lambda key: key // 1000
    )
    schema = "epoch int, n_blocks bigint, w1 double, w2 double, v1 double, v2 double"
    assert_table(
        training.fit_averaged_momentum(spark, data),
        schema,
        [(e, n, *w, *v) for e, n, w, v in history],
    )


def test_fit_averaged_normalized(spark, data):
    history = by_hand.averaged(
        by_hand.points(data), by_hand.normalized(), lambda key: key // 1000
    )
    schema = "epoch int, n_blocks bigint, w1 double, w2 double"
    assert_table(
        training.fit_averaged_normalized(spark, data),
        schema,
        [(e, n, *w) for e, n, w, _ in history],
    )


def test_fit_averaged_adagrad(spark, data):
    history = by_hand.averaged(
        by_hand.pairs(data), by_hand.adagrad(), lambda key: key // 1000
    )
    expected = [
        (epoch, j, n, *values)
        for epoch, n, w, h in history
        for j, *values in enumerate_coords(w, h)
    ]
    schema = "epoch int, coord int, n_blocks bigint, weight double, accumulator double"
    assert_table(training.fit_averaged_adagrad(spark, data), schema, expected)


def test_invalid_rows_are_logged_and_saved_with_model(
    spark, awkward_dir, tmp_path, caplog
):
    n_input = len(read_rows(awkward_dir, "labelled_pairs"))
    n_rejected = n_input - len(by_hand.pairs(awkward_dir))
    with caplog.at_level(logging.WARNING, logger="slopewise"):
        training.fit_batch(spark, awkward_dir)
        training.fit_batch(spark, awkward_dir, str(tmp_path))
    assert (
        caplog.messages == [f"set aside {n_rejected} of {n_input} rows as unusable"] * 2
    )
    folder = OutputFolder(spark, str(tmp_path))
    statuses = [row.status for row in folder.table("rejected").read().collect()]
    assert len(statuses) == n_rejected
    assert set(statuses) == {"no_features", "wrong_length", "bad_feature", "bad_label"}
    assert load_model(folder, "batch").weights == pytest.approx(
        by_hand.batch(by_hand.pairs(awkward_dir))[-1].w
    )


@pytest.mark.parametrize(
    "job",
    [
        training.fit_batch,
        training.fit_sgd,
        training.fit_minibatch,
        training.fit_normalized,
        training.fit_wide_batch,
        training.fit_averaged,
        training.fit_averaged_momentum,
        training.fit_averaged_adagrad,
        training.fit_keyed_pairs,
        training.fit_sparse_categories,
    ],
)
def test_raises_without_valid_rows(spark, unusable_dir, job):
    with pytest.raises(NoExamplesError):
        job(spark, unusable_dir)
