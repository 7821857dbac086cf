import numpy as np
import pytest

from slopewise import NoExamplesError
from slopewise.jobs import comparisons
from tests import by_hand
from tests.helpers import assert_schema, assert_table, collect_rows

FORMS = ("flat", "pairs", "typed")


def reference_histories(examples, *optimizer_names):
    rules = {
        "block_batch": by_hand.mean_step,
        **{name: getattr(by_hand, name) for name in optimizer_names},
    }
    return {"batch": by_hand.batch(examples)} | {
        n: by_hand.visits(examples, rule()) for n, rule in rules.items()
    }


def test_loss_curve(spark, data):
    examples, expected = by_hand.points(data), []
    for name, history in reference_histories(examples, "sgd", "momentum").items():
        weights = [[0.0, 0.0], *(entry.w for entry in history)]
        expected += [
            (name, step, by_hand.mse(examples, w)) for step, w in enumerate(weights)
        ]
    assert_table(
        comparisons.loss_curve(spark, data),
        "optimizer string, step int, mse double",
        expected,
    )


def test_compare_optimizers(spark, data):
    examples = by_hand.points(data)
    final_w = {
        n: h[-1].w
        for n, h in reference_histories(
            examples, "sgd", "momentum", "normalized", "adagrad"
        ).items()
    }
    ranking = sorted((by_hand.mse(examples, w), name, w) for name, w in final_w.items())
    expected = [
        (name, *w, mse, rank) for rank, (mse, name, w) in enumerate(ranking, start=1)
    ]
    schema = "optimizer string, w1 double, w2 double, mse double, loss_rank int"
    assert_table(comparisons.compare_optimizers(spark, data), schema, expected)


def test_compare_averaged_optimizers(spark, data):
    examples = by_hand.points(data)
    names = ("sgd", "momentum", "normalized", "adagrad")
    final_w = {
        n: by_hand.averaged(examples, getattr(by_hand, n)(), lambda key: key // 1000)[
            -1
        ][2]
        for n in names
    }
    ranking = sorted((by_hand.mse(examples, w), name, w) for name, w in final_w.items())
    expected = [
        (name, *w, mse, rank) for rank, (mse, name, w) in enumerate(ranking, start=1)
    ]
    schema = "optimizer string, w1 double, w2 double, mse double, loss_rank int"
    assert_table(comparisons.compare_averaged_optimizers(spark, data), schema, expected)


def test_steps_to_target_loss(spark, data):
    examples, expected = by_hand.points(data), []
    initial_mse, min_mse = (
        by_hand.mse(examples, w)
        for w in ([0, 0], np.linalg.lstsq(*by_hand.to_arrays(examples))[0])
    )
    for name, history in reference_histories(examples, "sgd", "momentum").items():
        for gap_fraction in (0.1, 0.01, 0.001, 0.0001):
            target = min_mse + gap_fraction * (initial_mse - min_mse)
            step = next(
                (
                    entry.step
                    for entry in history
                    if by_hand.mse(examples, entry.w) <= target
                ),
                None,
            )
            expected.append(
                (
                    name,
                    gap_fraction,
                    target,
                    step,
                    step and sum(entry.n_rows for entry in history[:step]),
                )
            )
    schema = "optimizer string, share_left double, target_mse double, step int, rows_seen bigint"
    assert_table(comparisons.steps_to_target_loss(spark, data), schema, expected)


def test_compare_row_orders(spark, data):
    sort_keys = {
        "key": lambda e: e.key,
        "block": lambda e: e.key % 10,
        "observed": lambda e: (e.row["observed_at"] is None, e.row["observed_at"]),
        "source": lambda e: (e.row["source_id"] is None, e.row["source_id"]),
    }
    examples, expected = by_hand.points(data), []
    for name, sort_key in sort_keys.items():
        w, online_mse = by_hand.train_online(sorted(examples, key=sort_key), [0.0, 0.0])
        expected.append((name, *w, by_hand.mse(examples, w), online_mse))
    schema = "row_order string, w1 double, w2 double, mse double, online_mse double"
    assert_table(comparisons.compare_row_orders(spark, data), schema, expected)


def test_compare_inputs(spark, data):
    examples = by_hand.points(data)
    w = by_hand.visits(examples, by_hand.mean_step())[-1].w
    expected = [(form, len(examples), *w, by_hand.mse(examples, w)) for form in FORMS]
    schema = "input_form string, n_rows bigint, w1 double, w2 double, mse double"
    assert_table(comparisons.compare_inputs(spark, data), schema, expected)


@pytest.mark.parametrize(
    "job",
    [
        comparisons.loss_curve,
        comparisons.compare_optimizers,
        comparisons.compare_averaged_optimizers,
        comparisons.steps_to_target_loss,
        comparisons.compare_row_orders,
        comparisons.compare_inputs,
    ],
)
def test_raises_when_no_valid_rows(spark, unusable_dir, job):
    with pytest.raises(NoExamplesError):
        job(spark, unusable_dir)


def test_compare_input_speed_benchmarks_same_fits_for_each_input_form(
    spark, awkward_dir, no_relay
):
    result = comparisons.compare_input_speed(spark, awkward_dir)
    examples = by_hand.points(awkward_dir)
    assert_schema(
        result,
        "input_form string, optimizer string, schedule string, n_rows bigint, seconds double, "
        "rows_per_second double, w1 double, w2 double",
    )
    rows = {row[:2]: row[2:] for row in collect_rows(result)}
    final_w = {
        name: h[-1].w
        for name, h in reference_histories(examples, "sgd", "momentum").items()
    }
    final_w["normalized"] = by_hand.averaged(
        examples, by_hand.normalized(), lambda key: key // 1000
    )[-1][2]
    final_w["minibatch"] = list(rows["flat", "minibatch"][-2:])
    del final_w["block_batch"]
    assert set(rows) == {(form, name) for form in FORMS for name in final_w}
    for (_, name), (schedule, n_rows, seconds, throughput, *w) in rows.items():
        assert schedule == (
            "averaged_key_ranges" if name == "normalized" else "in_order"
        )
        assert n_rows == len(examples) and throughput == pytest.approx(n_rows / seconds)
        assert w == pytest.approx(final_w[name], rel=1e-9)
