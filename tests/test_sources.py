import math

import pytest

from slopewise import (
    Sgd,
    Trainer,
    from_columns,
    from_lines,
    from_pair_rdd,
    from_pairs,
    from_records,
    linear_table,
)
from slopewise.frames import create_local_df
from tests import by_hand
from tests.helpers import assert_rows


def test_casts_numeric_types_to_double(spark):
    df = spark.sql(
        "SELECT 1 AS id, 2Y AS `a b`, 2.5BD AS `c.d`, float(0.5) AS e, 7L AS y"
    )
    examples = from_columns(df, ["a b", "c.d", "e"], "y", key="id", intercept=True)
    assert examples.width == 4
    assert_rows(
        examples.rows.select("features", "label"), [([1.0, 2.0, 2.5, 0.5], 7.0)]
    )


def test_rejected_rows_keep_values_and_report_first_failure_reason(spark):
    rows = [(1, 1.0, 1.0), (2, None, math.nan), (3, 1.0, math.inf), (4, -math.inf, 1.0)]
    examples = from_columns(
        create_local_df(spark, rows, "id int, x double, y double"), ["x"], "y"
    )
    expected = [
        (*rows[1], "bad_feature"),
        (*rows[2], "bad_label"),
        (*rows[3], "bad_feature"),
    ]
    assert_rows(examples.screening.rejected, expected)


def test_rdd_pairs_are_keyed_by_index(spark):
    pairs_rdd = spark.sparkContext.parallelize(
        [((1, 2), 3), (None, 1), ([1.0], 1), ([4.0, 5.0], 6.0), ([1, 2], None)], 2
    )
    examples = from_pair_rdd(spark, pairs_rdd, width=2)
    assert_rows(
        examples.rows.select("pair_id", "features", "label"),
        [(0, [1.0, 2.0], 3.0), (3, [4.0, 5.0], 6.0)],
    )
    rejected_df = examples.screening.rejected.select("pair_id", "status")
    assert_rows(
        rejected_df, [(1, "no_features"), (2, "wrong_length"), (4, "bad_label")]
    )


def test_from_lines_supports_custom_field_count(spark):
    lines_df = create_local_df(spark, [("1, 2,3e0,-4",), ("1,2,3",)], "text string")
    examples = from_lines(lines_df, line="text", fields=["a", "b", "c", "d"])
    assert_rows(examples.rows.select("features", "label"), [([1.0, 2.0, 3.0], -4.0)])
    assert_rows(
        examples.screening.rejected.select("text", "status"), [("1,2,3", "field_count")]
    )


@pytest.mark.parametrize(
    ("load", "error"),
    [
        (lambda df: from_columns(df, [], "y"), ValueError),
        (lambda df: from_columns(df, ["y"], "y", key="absent"), ValueError),
        (lambda df: from_columns(df, ["name"], "y"), TypeError),
        (lambda df: from_pairs(df, 1, features="y", label="y"), TypeError),
        (lambda df: from_records(df, "x double, y double", "y"), ValueError),
        (lambda df: from_records(df, "name double, y double", "y"), TypeError),
        (
            lambda df: from_columns(df, ["y"], "y", key="name").in_key_ranges(10),
            ValueError,
        ),
        (lambda df: from_columns(df, ["y"], "y").in_blocks(0), ValueError),
    ],
)
def test_rejects_invalid_schema_or_arguments_before_reading_rows(spark, load, error):
    with pytest.raises(error):
        load(spark.sql("SELECT 'a' AS name, 1D AS y"))


def test_composite_key_orders_rows_with_nulls_last(spark):
    rows = [
        ("a", 1, 1.0, 1.0),
        ("a", 2, 2.0, -1.0),
        ("a", None, 3.0, 2.0),
        ("b", 0, 1.0, 5.0),
        (None, 0, 2.0, 3.0),
    ]
    df = create_local_df(
        spark, rows[::-1], "name string, number int, x double, y double"
    )
    fit = Trainer(from_columns(df, ["x"], "y", key=["name", "number"])).fit(
        Sgd(0.1, epochs=1)
    )
    sorted_examples = [by_hand.Example(0, [x], y, {}) for *_, x, y in rows]
    assert fit.model.weights == pytest.approx(
        by_hand.sgd(0.1)(sorted_examples, [0.0], [])[0]
    )


@pytest.mark.parametrize(("offset", "solution"), [(5, (4.6, 0.4)), (1, (3, 2))])
def test_linear_table_loss_is_near_zero_at_known_solution(spark, offset, solution):
    examples = from_columns(
        linear_table(spark, offset=offset), ["x1", "x2"], "y", key="i"
    )
    assert Trainer(examples).loss(solution) < 1e-20
