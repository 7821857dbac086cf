"""Test deduplication by ID, materialization, row mapping, connected components and tiled pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

from slopewise.frames import create_local_df
from slopewise.llm.components import connected_components
from slopewise.llm.corpus import deduplicate_by_id
from slopewise.llm.steps import map_rows, materialize
from slopewise.llm.tiles import compare_in_tiles, compare_with_pruning, assign_slots
from tests.llm.helpers import table

MEMBER_SCHEMA = "id int, group_key int, guest boolean, n_bytes int"


def pairs_met(seated):
    def generate_pairs(left_rows, right_rows):
        pairs = (
            product(left_rows, right_rows) if right_rows else combinations(left_rows, 2)
        )
        return (
            (*sorted(left + right), len(left_rows) + len(right_rows or ()))
            for left, right in pairs
        )

    return compare_in_tiles(
        seated.select("id", "seat"), generate_pairs, "a int, b int, size int"
    )


def test_deduplicate_by_id_keeps_one_row_per_id_and_all_columns(spark):
    df = table(spark, [(1, "a"), (1, "b"), (2, None), (2, None), (None, "c"), (3, "")])
    deduplicated_df = deduplicate_by_id(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "b"),
        (2, None),
        (3, ""),
    ]


def test_materialize_truncates_lineage_and_preserves_spark_conf(spark):
    original_conf = spark.conf.getAll
    materialized_df = materialize(spark.range(100).groupBy("id").count())
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    assert materialized_df.count() == 100
    assert spark.conf.getAll == original_conf


def test_map_rows_converts_only_requested_columns_to_numpy(spark):
    def describe_rows(rows):
        return (
            (type(array).__name__, array.tolist(), type(values).__name__, values)
            for array, values in rows
        )

    vectors = [[2**53 + i] * (i % 4) for i in range(600)]
    df = create_local_df(
        spark, zip(vectors, vectors), "named array<long>, other array<long>"
    ).coalesce(1)
    result = map_rows(
        df,
        describe_rows,
        "a string, b array<long>, c string, d array<long>",
        as_numpy=["named"],
    )
    assert result.collect() == [
        ("ndarray", vector, "list", vector) for vector in vectors
    ]


def test_connected_components_on_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (600, 601),
        (601, 600),
        (7, None),
    ]
    expected = (
        dict.fromkeys(chain, -20)
        | dict.fromkeys([*range(100, 400), 999], 100)
        | {600: 600, 601: 600}
    )
    assert (
        dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_large_group_pairs_are_compared_once_in_small_tiles_across_partitions(
    spark, small_blocks
):
    members = [(i, 0, i >= 60, 1) for i in range(90)] + [
        (90, 1, False, 1),
        (91, 2, True, 1),
    ]
    slots_df = assign_slots(create_local_df(spark, members, MEMBER_SCHEMA), ["id"])
    pairs = pairs_met(slots_df).selectExpr("*", "spark_partition_id()").collect()
    assert Counter(row[:2] for row in pairs) == Counter(
        pair for pair in combinations(range(90), 2) if pair[0] < 60
    )
    assert max(row[2] for row in pairs) < 30
    assert max(Counter(row[3] for row in pairs).values()) < len(pairs) / 3


def test_large_group_prunes_only_pairs_of_resolved_members(spark, small_blocks):
    members = [(i, 0, False, 1) for i in range(500)] + [
        (500, 1, False, 1),
        (501, 1, True, 1),
    ]
    slots_df = assign_slots(create_local_df(spark, members, MEMBER_SCHEMA), ["id"])
    pairs = compare_with_pruning(
        slots_df, pairs_met, lambda df, _: df.selectExpr("*", "id >= 3 AS settled")
    ).collect()
    assert {row[:2] for row in pairs} >= {
        (500, 501),
        *(pair for pair in combinations(range(500), 2) if pair[0] < 3),
    }
    assert len(pairs) < 20 * len(members)
