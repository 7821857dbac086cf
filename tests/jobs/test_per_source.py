from bisect import bisect_left, bisect_right
from datetime import timedelta

from slopewise import OutputFolder
from slopewise.jobs import per_source
from tests import by_hand
from tests.awkward import START
from tests.by_hand import enumerate_coords, finite_or_none
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_rows,
    assert_schema,
    assert_table,
    collect_rows,
)


def test_fit_sgd_per_source(spark, data):
    examples, expected = by_hand.pairs(data), []
    global_weights = by_hand.batch(examples)[-1].w
    for source, rows in by_hand.group_by_source(examples).items():
        w = by_hand.visits(rows, by_hand.sgd(), n_blocks=1, w=global_weights)[-1].w
        expected += [
            (source, j, len(rows), weight)
            for j, weight in enumerate_coords(finite_or_none(w))
        ]
    schema = "source_id bigint, coord int, n_rows bigint, weight double"
    assert_table(per_source.fit_sgd_per_source(spark, data), schema, expected)


def test_compare_optimizers_per_source(spark, data):
    optimizers = {
        "momentum": by_hand.momentum(),
        "normalized": by_hand.normalized(),
        "sgd": by_hand.sgd(),
    }
    expected = []
    for source, rows in by_hand.group_by_source(by_hand.points(data)).items():
        weights = {
            name: by_hand.visits(rows, optimizer, n_blocks=1)[-1].w
            for name, optimizer in optimizers.items()
        }
        results = {
            name: finite_or_none([*w, by_hand.mse(rows, w)])
            for name, w in weights.items()
        }
        best = min(
            (result[-1], name)
            for name, result in results.items()
            if result[-1] is not None
        )[1]
        expected += [
            (source, name, len(rows), *result, name == best)
            for name, result in results.items()
        ]
    schema = "source_id bigint, optimizer string, n_rows bigint, w1 double, w2 double, mse double, is_best boolean"
    assert_table(
        per_source.compare_optimizers_per_source(spark, data), schema, expected
    )


def test_returns_no_models_without_valid_rows(spark, unusable_dir):
    assert per_source.fit_sgd_per_source(spark, unusable_dir).count() == 0
    assert per_source.compare_optimizers_per_source(spark, unusable_dir).count() == 0
    assert per_source.resume_source_models(spark, unusable_dir).count() == 0
    assert_rows(per_source.predict_as_of(spark, unusable_dir), [(1, None, None, None)])


def reference_refresh(data):
    models = by_hand.current_models(data)
    examples = by_hand.group_by_source(by_hand.sort_by_load_time(by_hand.points(data)))
    for source in {*models, *examples}:
        model, rows, w, v = (
            models.get(source),
            examples.get(source, []),
            [0.0, 0.0],
            [0.0, 0.0],
        )
        if model:
            rows = [
                example
                for example in rows
                if example.row["loaded_at"] > model["saved_at"]
            ]
            w = model["weights"]
            v = model["velocity"] if by_hand.is_vector(model["velocity"], 2) else v
        w, v = by_hand.momentum()(rows, w, v)
        outcome = "inserted" if not model else "updated" if rows else "unchanged"
        saved_at = rows[-1].row["loaded_at"] if rows else model["saved_at"]
        yield source, outcome, len(rows), *finite_or_none([*w, *v]), saved_at


def test_resume_source_models(spark, data):
    schema = (
        "source_id bigint, outcome string, n_new bigint, w1 double, w2 double, v1 double, v2 double, "
        "saved_at timestamp"
    )
    assert_table(
        per_source.resume_source_models(spark, data), schema, reference_refresh(data)
    )


def test_resume_source_models_saves_only_finite_models_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    expected = list(reference_refresh(awkward_dir))
    finite_models = [
        (row[0], row[-1], row[3:5], row[5:7]) for row in expected if row[3] is not None
    ]
    assert len(finite_models) < len(expected)
    current_table = OutputFolder(spark, str(tmp_path)).table("current_models")
    per_source.resume_source_models(spark, awkward_dir, str(tmp_path))
    assert_rows(current_table.read().drop("model_id"), finite_models)
    first_run_rows = collect_rows(current_table.read())
    rerun_df = per_source.resume_source_models(spark, awkward_dir, str(tmp_path))
    assert {row.outcome for row in rerun_df.where("w1 IS NOT NULL").collect()} == {
        "unchanged"
    }
    assert_rows(current_table.read(), first_run_rows, rel=0, tiny=0)


def test_predict_as_of(spark, data):
    schema = "point_id bigint, model_id bigint, prediction double, residual double"
    result = per_source.predict_as_of(spark, data)
    assert_matches_sql(
        result, schema, data, per_source.AS_OF_PREDICTIONS_SQL, rel=0, tiny=0
    )


def test_worst_residuals(spark, data):
    schema = (
        "source_id bigint, place int, point_id bigint, model_id bigint, residual double"
    )
    result = per_source.worst_residuals(spark, data)
    assert_matches_sql(
        result, schema, data, per_source.WORST_RESIDUALS_SQL, rel=0, tiny=0
    )


def test_residual_quantiles(spark, data):
    result = per_source.residual_quantiles(spark, data)
    assert_schema(
        result, "source_id bigint, n_rows bigint, p50 double, p90 double, p99 double"
    )
    rows = collect_rows(result)
    models = by_hand.current_models(data)
    examples = by_hand.group_by_source(by_hand.points(data))
    assert sorted(row[0] for row in rows) == sorted(models.keys() & examples.keys())
    for source, n_rows, *estimates in rows:
        errors = sorted(
            abs(by_hand.dot(e.x, models[source]["weights"]) - e.y)
            for e in examples[source]
        )
        assert n_rows == len(errors) and estimates == sorted(estimates)
        tolerance = 1 + 0.001 * n_rows
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(errors, estimate) + 1
            max_rank = bisect_right(errors, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_rows <= max_rank + tolerance
            )


def test_retrain_and_promote(spark, data):
    sources = by_hand.group_by_source(by_hand.points(data))
    models = by_hand.current_models(data)
    expected = []
    cutoff = max(
        e.row["loaded_at"] for rows in sources.values() for e in rows
    ) - timedelta(hours=168)
    for source, rows in sources.items():
        splits = by_hand.group_examples(rows, lambda e: e.row["loaded_at"] > cutoff)
        train, test, model = (
            splits.get(False, []),
            splits.get(True, []),
            models.get(source, {}),
        )
        w = (
            finite_or_none(by_hand.batch(train, w=model.get("weights"))[-1].w)
            if train
            else [None, None]
        )
        current_mse, candidate_mse = (
            (
                finite_or_none([by_hand.mse(test, weights)])[0]
                if test and by_hand.is_vector(weights, 2)
                else None
            )
            for weights in (model.get("weights"), w)
        )
        promoted = candidate_mse is not None and (
            current_mse is None or candidate_mse < 0.999 * current_mse
        )
        expected.append(
            (
                source,
                len(train),
                len(test),
                model.get("model_id"),
                *w,
                current_mse,
                candidate_mse,
                promoted,
            )
        )
    schema = (
        "source_id bigint, n_train bigint, n_test bigint, model_id bigint, w1 double, w2 double, "
        "current_mse double, candidate_mse double, promoted boolean"
    )
    assert_table(per_source.retrain_and_promote(spark, data), schema, expected)


def test_publishes_best_model_per_source_idempotently(spark, tmp_path):
    def make_point(source, hours, x1=1000.0 / 2**0.5):
        """Build a point. With the default x1, one gradient step reaches the exact weights (2, 0)."""
        loaded_at = START + timedelta(hours=hours)
        return {
            "point_id": hours + source,
            "source_id": source,
            "loaded_at": loaded_at,
            "x1": x1,
            "x2": 0,
            "y": 2 * x1,
        }

    # Source 1 improves, 2 is already optimal, 3 has no model, 4 has no training rows, 5 diverges and 6 has no rows.
    points = [make_point(source, hours) for source in (1, 2, 3) for hours in (0, 168)]
    points += [make_point(4, 100), make_point(5, 0, x1=1e100), make_point(5, 168)]
    saved_weights = {
        1: [1.0, 0.0],
        2: [2.0, 0.0],
        4: [1.0, 0.0],
        5: [1.0, 0.0],
        6: [3.0, 3.0],
        7: [1.0],
    }
    models = [
        {"model_id": -key, "source_id": key, "saved_at": START, "weights": w}
        for key, w in saved_weights.items()
    ]
    data = add_file(add_file(tmp_path, "flat_points", points), "source_models", models)
    output = str(tmp_path / "out")
    for _ in range(2):
        per_source.retrain_and_promote(spark, data, output)
    unchanged_rows = [
        (source, -source, saved_weights[source], False) for source in (2, 4, 5, 6)
    ]
    published_df = OutputFolder(spark, output).table("published_models").read()
    assert_rows(
        published_df,
        [(1, -1, [2.0, 0.0], True), (3, None, [2.0, 0.0], True), *unchanged_rows],
    )
    assert_rows(
        OutputFolder(spark, output).table("rejected_models").read().select("model_id"),
        [(-7,)],
    )


def test_skips_retraining_without_valid_rows(spark, unusable_dir):
    assert per_source.retrain_and_promote(spark, unusable_dir).count() == 0
