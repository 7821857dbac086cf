"""Tests for the operators with schemas and session configs that the built-in jobs do not use."""

import pytest
from pyspark.sql.functions import expr

from slopewise import (
    Adagrad,
    Batch,
    BlockBatch,
    MiniBatch,
    Momentum,
    Normalized,
    Sgd,
    Trainer,
    fit_averaged,
    fit_groups,
    from_pairs,
    learn,
    predict,
)
from slopewise.operators.blocks import pack_blocks
from tests import by_hand
from tests.generated import random_examples
from tests.helpers import assert_rows, session_settings

OPTIMIZER_CASES = [
    Batch(0.1),
    BlockBatch(0.1),
    MiniBatch(0.1),
    Sgd(0.01),
    Momentum(0.001),
    Normalized(0.01),
    Adagrad(0.5),
]


@pytest.mark.parametrize("name", ["place", "piece", "shop name"])
def test_fit_groups_supports_string_keys_and_arbitrary_column_names(
    spark, as_if_large, name
):
    examples, rows = random_examples(spark, n_rows=300, width=2)
    examples = examples.with_column(name, expr("if(id % 10 = 0, 'näher', '')"))
    groups = by_hand.group_examples(rows, lambda e: "" if e.key % 10 else "näher")
    for optimizer, update in {
        Sgd(0.01, 1): by_hand.sgd(0.01),
        Adagrad(0.1, 1): by_hand.adagrad(0.1),
    }.items():
        expected = [
            (key, optimizer.name, len(group), update(group, [0.0] * 2, [0.0] * 2)[0])
            for key, group in groups.items()
        ]
        models_df = fit_groups(examples, name, [optimizer])
        assert models_df.columns == [name, "optimizer", "n_rows", "weights"]
        assert_rows(models_df, expected)


def test_all_optimizers_converge_without_key_column(spark, as_if_large):
    keyed_examples, rows = random_examples(spark, n_rows=300, width=2)
    examples = from_pairs(keyed_examples.rows.select("features", "label"), 2).in_blocks(
        3
    )
    min_mse = learn(examples).mse
    for fit in (
        *Trainer(examples).fit_all(OPTIMIZER_CASES),
        fit_averaged(examples, Adagrad(0.5)),
    ):
        assert fit.n_rows == len(rows)
        assert min_mse <= by_hand.mse(rows, fit.model.weights) < 1.2 * min_mse


def test_fits_are_independent_of_session_config(spark):
    examples = random_examples(spark, n_rows=300, width=6)[0].in_blocks(3)
    baseline_fits = Trainer(examples).fit_all(OPTIMIZER_CASES)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1000",
        "spark.sql.execution.arrow.useLargeVarTypes": "true",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        for fit, expected in zip(
            Trainer(examples).fit_all(OPTIMIZER_CASES), baseline_fits, strict=True
        ):
            assert fit.model.vector == pytest.approx(expected.model.vector, rel=1e-10)


def test_float_vectors_are_scored_in_double_precision(spark):
    df = spark.sql(
        "SELECT array(float(0.5), float(2)) AS `in put`, 1 AS y UNION ALL SELECT array(float(1)), 1"
    )
    scored_df = predict(df, [1e-9, 1.0], features="in put", label="y")
    assert_rows(
        scored_df.select("prediction", "residual"),
        [(2 + 5e-10, 1 + 5e-10), (None, None)],
        rel=1e-15,
    )


def test_pack_blocks_preserves_wide_vectors(spark):
    examples, rows = random_examples(spark, n_rows=7, width=40)
    duplicated = examples.with_rows(examples.rows.union(examples.rows)).in_key_ranges(5)
    blocks = by_hand.group_examples(sorted(rows * 2), lambda e: e.key // 5)
    assert_rows(
        pack_blocks(duplicated),
        [
            (block, len(group), [e[:3] for e in group])
            for block, group in blocks.items()
        ],
        rel=0,
    )
