"""Tests for the shuffle volume and edge-case handling of pack_blocks."""

import re

import pytest
from pyspark.sql.functions import expr

from slopewise.frames import create_local_df
from slopewise.operators import blocks
from slopewise.sources import from_pairs
from tests.helpers import assert_rows

PAIR_SCHEMA = "pair_id bigint, features array<double>, label double"


def numbered_examples(spark, n_keys, n_copies=0):
    """Return one example per key, plus `n_copies` duplicates of the first."""
    ids_df = spark.range(n_keys + n_copies, numPartitions=4).selectExpr(
        f"if(id < {n_keys}, id, 0) AS pair_id"
    )
    pairs_df = ids_df.selectExpr(
        "pair_id", "array(1D, pair_id) AS features", "2D * pair_id AS label"
    )
    return from_pairs(pairs_df, 2, key="pair_id").in_key_ranges(100)


def count_shuffled_rows(df, capsys):
    """Execute the DataFrame and return the row count of each shuffle stage in its plan."""
    df.collect()
    df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
        )
    ]


def test_examples_are_shuffled_once(spark, capsys):
    assert count_shuffled_rows(
        blocks.pack_blocks(numbered_examples(spark, 900)), capsys
    ) == [900]


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, capsys):
    packed_df = blocks.pack_blocks(numbered_examples(spark, 200, n_copies=20_000))
    assert 200 <= sum(count_shuffled_rows(packed_df, capsys)) < 400
    examples = [(key, [1, key], 2 * key) for key in [0] * 20_000 + list(range(200))]
    assert_rows(
        packed_df, [(0, 20_100, examples[:-100]), (1, 100, examples[-100:])], rel=0
    )


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "PACK_VALUES", 300)
    n_blocks = 3 * spark.sparkContext.defaultParallelism
    assert (
        blocks.pack_blocks(
            numbered_examples(spark, 100 * n_blocks)
        ).rdd.getNumPartitions()
        == n_blocks
    )


@pytest.fixture(params=[0, 1, 10], ids=["none apart", "one apart", "all apart"])
def crowding(request, monkeypatch):
    monkeypatch.setattr(blocks, "CROWDED_ROWS", 0)
    monkeypatch.setattr(blocks, "MOST_CROWDED", request.param)


def test_handles_null_keys_duplicate_ids_and_invalid_rows(spark, crowding):
    null_key_row = (None, [1.0, 2.0], 3.0)
    first_row = (7, [4.0, 5.0], 6.0)
    negative_key_row = (-1, [0.0, 1.0], 2.0)
    high_key_row = (250, [3.0, 3.0], 3.0)
    duplicates = [(None, [8.0, 8.0], 8.0), first_row, (7, [0.0, 0.0], 0.0)]
    invalid = [
        (1, None, 1.0),
        (2, [], 1.0),
        (3, [1.0, None], 1.0),
        (400, [1.0, 1.0], None),
    ]
    df = create_local_df(
        spark,
        [
            high_key_row,
            first_row,
            null_key_row,
            negative_key_row,
            *duplicates,
            *invalid,
        ],
        PAIR_SCHEMA,
    ).coalesce(1)
    examples = from_pairs(df, 2, key="pair_id").in_key_ranges(100)
    expected = [
        (-1, 1, [negative_key_row]),
        (0, 5, [null_key_row] * 2 + [first_row] * 3),
    ]
    assert_rows(
        blocks.pack_blocks(examples), [*expected, (2, 1, [high_key_row])], rel=0
    )
    with_null_block = examples.with_blocks(expr("nullif(block_id, 2)"), None)
    assert_rows(
        blocks.pack_blocks(with_null_block),
        [*expected, (None, 1, [high_key_row])],
        rel=0,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1.0)]], ids=["empty", "unusable"])
def test_returns_no_blocks_without_valid_examples(spark, rows):
    examples = from_pairs(
        create_local_df(spark, rows, PAIR_SCHEMA), 2, key="pair_id"
    ).in_key_ranges(100)
    assert_rows(blocks.pack_blocks(examples), [])
