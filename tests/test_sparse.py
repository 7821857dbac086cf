"""Tests for sparse models (one weight per category): results on skewed data and shuffle volume per epoch."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from slopewise import Adagrad, DivergedError, NoExamplesError, fit_categories
from slopewise.operators import sparse
from slopewise.plans import runs, shards
from tests.helpers import assert_rows, collect_rows, session_settings


def fit(df, epochs):
    category_cols = {name: col(name) for name in df.columns[1:]}
    return fit_categories(df, category_cols, col("label"), Adagrad(epochs=epochs))


def reference_fit(df, epochs):
    rows = collect_rows(df)
    features = list(
        {
            pair
            for row in rows
            for pair in zip(df.columns[1:], row[1:])
            if pair[1] is not None
        }
    )
    one_hot = np.array(
        [
            [row[df.columns.index(name)] == value for name, value in features]
            for row in rows
        ],
        dtype=float,
    )
    labels = np.array([row[0] for row in rows])
    weights = np.zeros(len(features))
    grad_sq_sum = 0.0
    for _ in range(epochs):
        gradients = 2 * (one_hot @ weights - labels) @ one_hot
        grad_sq_sum += gradients**2
        weights -= 0.1 * gradients / np.sqrt(grad_sq_sum + 1e-8)
    feature_stats = zip(
        features,
        one_hot.sum(axis=0),
        weights,
        (one_hot @ weights - labels) ** 2 @ one_hot,
    )
    return [
        (*feature, int(n_rows), weight, sse / n_rows)
        for feature, n_rows, weight, sse in feature_stats
    ]


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_each_pass_shuffles_under_8_bytes_per_row_with_hashed_ids(spark, monkeypatch):
    n_rows = 600_000
    shuffle_bytes = []
    with_sums = sparse._with_sums

    def with_sums_spy(*args, **kwargs):
        existing_files = list_shuffle_files(spark)
        sums_df = with_sums(*args, **kwargs)
        sums_df.toArrow()
        shuffle_bytes.append(
            sum(
                file.stat().st_size
                for file in list_shuffle_files(spark) - existing_files
            )
        )
        return sums_df

    monkeypatch.setattr(sparse, "_with_sums", with_sums_spy)
    id_exprs = "pmod(xxhash64(id, 1), 8000) AS a", "pmod(xxhash64(id, 2), 6000) AS b"
    fit(
        spark.range(n_rows, numPartitions=32).selectExpr("sin(id) AS label", *id_exprs),
        1,
    )
    assert len(shuffle_bytes) == 2 and 0 < max(shuffle_bytes) < 8 * n_rows


@pytest.mark.parametrize(
    "ids",
    [
        [
            "if(id % 3 = 0, NULL, xxhash64(id % 40)) AS a",
            "if(id % 2 = 0, NULL, id % 7) AS b",
            "nullif(id % 5, 0) AS c",
        ],
        ["if(id < 5, id - 2, NULL) AS a"],
    ],
)
def test_multi_chunk_shards_match_reference_with_null_and_extreme_ids(
    spark, monkeypatch, ids
):
    monkeypatch.setattr(runs, "MIN_BATCH_BYTES", 1)
    monkeypatch.setattr(shards, "SHARD_IDS", 160)
    df = spark.range(600).selectExpr("sin(id) + 1 AS label", *ids)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        assert_rows(fit(df, 2), reference_fit(df, 2))


def test_hot_key_duplicates_span_multiple_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_IDS", 12_000)
    df = spark.range(60_000, numPartitions=1).selectExpr("if(id % 2 = 0, 0, id) AS id")
    df.selectExpr("1D AS label", "id % 997 AS a", "id % 499 AS b").write.parquet(
        str(tmp_path / "rows")
    )
    sharded_df, _ = shards.grid_partition(
        spark.read.parquet(str(tmp_path / "rows")), 60_000, {"a": 997, "b": 499}
    )
    partition_sizes = [
        size
        for _, size in collect_rows(sharded_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 12_000


def test_all_null_categories_and_weight_overflow_raise_errors(spark):
    with pytest.raises(NoExamplesError):
        fit(spark.range(9).selectExpr("1D AS label", "bigint(NULL) AS a"), 1)
    with pytest.raises(DivergedError, match="epoch 1 of sparse adagrad"):
        fit(spark.range(9).selectExpr("if(id = 0, 1e308, 1D) AS label", "id AS a"), 2)
