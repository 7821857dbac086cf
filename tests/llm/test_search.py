"""Tests for top-k vector search against a brute-force reference."""

import math
import tracemalloc

import numpy as np
import pytest

from slopewise.llm.mtree import HIGHEST, LOWEST, MTree
from slopewise.llm.search import quantized, top_k
from tests.helpers import assert_table
from tests.llm.helpers import get_executed_plan, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SCHEMA = "query_id long, rank int, vec_id long, score long"


def brute_force_top_k(queries, vectors, k):
    def score(left, right):
        return max(LOWEST, min(HIGHEST, sum(x * y for x, y in zip(left, right))))

    for query_id, query in queries:
        ranking = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:k], start=1)
        )


@pytest.mark.parametrize("spread", [1, 40])
def test_tree_prunes_most_of_clustered_shard_with_full_recall(spread):
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (40, 6))[
        rng.integers(40, size=5000)
    ] + rng.integers(-spread, spread, (5000, 6))
    tree = MTree(np.arange(5000), points)
    _, ids, scores = tree.search(np.arange(100), points[:100], 10)
    all_scores = points[:100] @ points.T
    np.fill_diagonal(all_scores, -(10**12))
    expected_ids = np.argsort(-all_scores, axis=1, kind="stable")[:, :10]
    assert ids.tolist() == expected_ids.ravel().tolist()
    assert (
        scores.tolist()
        == np.take_along_axis(all_scores, expected_ids, axis=1).ravel().tolist()
    )
    assert tree.n_computed < all_scores.size / 5


def test_search_does_not_copy_pages_per_query():
    points = np.random.default_rng(2).integers(-100, 100, (2000, 256))
    tree = MTree(np.arange(2000), points)
    tracemalloc.start()
    try:
        tree.search(np.arange(200), points[:200], 10)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * points.nbytes


@pytest.mark.parametrize("k", [1, 10, 1500])
@pytest.mark.parametrize(
    "scale",
    [0, 1, 2**27 + 1, 2**40],
    ids=["zeros", "ties", "beyond doubles", "clamped"],
)
def test_deep_tree_ranks_ties_and_large_scores_exactly(scale, k):
    ids = np.arange(-700, 800)
    points = np.random.default_rng(3).integers(-4, 5, (1500, 5)) * scale
    points[::5] = points[0]
    vectors = list(zip(ids.tolist(), points.tolist()))
    result = MTree(ids, points).search(ids[::71], points[::71], k)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors[::71], vectors, k)
    ]
    assert list(zip(*(column.tolist() for column in result))) == expected


def test_sharded_search_handles_ties_and_many_duplicates(spark, small_blocks):
    rng = np.random.default_rng(1)
    vectors = [
        (n - 50, [2, 2, -1, 0] if n % 3 == 0 else rng.integers(-3, 4, 4).tolist())
        for n in range(700)
    ]
    queries = vectors[::14] + [(10**6, [0, 0, 0, 0])]
    result = top_k(
        table(spark, queries, VECTOR_SCHEMA), table(spark, vectors, VECTOR_SCHEMA)
    )
    assert_table(result, SCHEMA, brute_force_top_k(queries, vectors, 10))


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, []),
        (2, [3] * 5000),
        (3, [-1]),
        (4, [2**53 + 1, 1]),
        (5, [-(2**62), 5]),
        (6, [2**40]),
    ]
    df = table(
        spark,
        [*valid_rows, valid_rows[0], (7, None), (8, [1, None]), (None, [9, 9])],
        VECTOR_SCHEMA,
    )
    assert_table(top_k(df, df), SCHEMA, brute_force_top_k(valid_rows, valid_rows, 10))


@pytest.mark.parametrize("kind", ["tinyint", "smallint", "int", "bigint"])
def test_vectors_with_nulls_are_excluded_for_all_integer_types(spark, kind):
    valid_rows = [(0, [-128, 127]), (1, []), (2, [0]), (3, [5, 1])]
    invalid_rows = [(4, None), (5, [None]), (6, [127, None]), (None, [9, 9])]
    df = table(
        spark,
        [*valid_rows, valid_rows[3], *invalid_rows],
        f"vec_id int, vector array<{kind}>",
    )
    assert_table(top_k(df, df), SCHEMA, brute_force_top_k(valid_rows, valid_rows, 10))


def test_quantization_floors_values_and_maps_non_finite_to_null(spark):
    df = table(
        spark,
        [(1, [0.5, -0.0001, math.nan, -math.inf, None])],
        "vec_id long, embedding array<float>",
    )
    assert df.select(quantized("embedding")).first()[0] == [512, -1, None, None, None]
    with pytest.raises(TypeError, match="integers"):
        top_k(*[df.withColumnRenamed("embedding", "vector")] * 2)


def test_vector_expression_is_evaluated_once_per_input(spark, tmp_path):
    embeddings = [(1, [1.0]), (2, [2.0]), (3, [math.nan]), (4, None), (None, [3.0])]
    spark.createDataFrame(
        embeddings, "vec_id long, embedding array<float>"
    ).write.parquet(f"{tmp_path}/embeddings")
    df = spark.read.parquet(f"{tmp_path}/embeddings").withColumn(
        "vector", quantized("embedding", scale=2)
    )
    result = top_k(df, df)
    assert get_executed_plan(result).count("FLOOR(") == 2
    assert_table(result, SCHEMA, [(1, 1, 2, 8), (2, 1, 1, 8)])


def test_result_is_empty_without_queries_or_candidates(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    for queries, vectors in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_table(top_k(queries, vectors), SCHEMA, [])
