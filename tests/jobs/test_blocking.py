import math
from collections import Counter

import numpy as np

from slopewise.jobs import blocking
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_rows,
    assert_schema,
    read_rows,
    collect_rows,
)

POINT_SCHEMA = "point_id bigint, x1 double, x2 double, y double"


def test_select_block(spark, data):
    assert_matches_sql(
        blocking.select_block(spark, data),
        POINT_SCHEMA,
        data,
        blocking.SELECTED_BLOCK_SQL,
        rel=0,
    )


def test_pack_blocks(spark, data):
    schema = (
        "block_id bigint, n_rows bigint, "
        "examples array<struct<pair_id:bigint,features:array<double>,label:double>>"
    )
    assert_matches_sql(
        blocking.pack_blocks(spark, data),
        schema,
        data,
        blocking.PACKED_BLOCKS_SQL,
        rel=0,
    )


def test_block_counts(spark, data):
    schema = "block_id int, n_rows bigint, n_usable bigint"
    assert_matches_sql(
        blocking.block_counts(spark, data), schema, data, blocking.BLOCK_COUNTS_SQL
    )


def test_block_counts_handles_empty_input(spark, tmp_path):
    counts_df = blocking.block_counts(spark, add_file(tmp_path, "flat_points", []))
    assert_rows(counts_df, [(block, 0, 0) for block in range(-1, 10)])


def test_rebalance(spark, data):
    result = blocking.rebalance(spark, data)
    points = read_rows(data, "flat_points")
    assert_schema(result, f"{POINT_SCHEMA}, partition_id int")
    assert_rows(
        result.drop("partition_id"),
        [[row[name] for name in blocking.POINT_COLUMNS] for row in points],
    )
    partition_sizes = Counter(row[-1] for row in collect_rows(result))
    assert all(
        abs(partition_sizes[partition] - len(points) / 10) <= 3
        for partition in range(10)
    )


def test_assign_blocks(spark, data):
    result = blocking.assign_blocks(spark, data)
    records = read_rows(data, "raw_records")
    assert_schema(
        result, "record_id bigint, file_name string, block_id int, file_block_id int"
    )
    assert_rows(
        result.drop("file_block_id"),
        [(r["record_id"], r["file_name"], r["record_id"] % 10) for r in records],
    )
    assigned = {(name, block) for _, name, _, block in collect_rows(result)}
    assert len(assigned) == len({record["file_name"] for record in records})
    file_counts = Counter(block for _, block in assigned)
    assert set(file_counts) <= set(range(10))
    assert all(
        abs(file_counts[block] - len(assigned) / 10) <= 3 + 2 * math.sqrt(len(assigned))
        for block in range(10)
    )


def test_resample_rows(spark, data):
    result = blocking.resample_rows(spark, data)
    assert_schema(result, "pair_id bigint, draws int")
    rows = sorted(collect_rows(result))
    assert [key for key, _ in rows] == sorted(
        row["pair_id"] for row in read_rows(data, "labelled_pairs")
    )
    draws = np.array(list(dict(rows).values()))
    assert abs(draws.mean() - 30) <= 40 / math.sqrt(len(draws))
    assert abs(draws.var() - 30) <= 300 / math.sqrt(len(draws))
    assert sorted(collect_rows(blocking.resample_rows(spark, data, seed=43))) != rows


def test_resample_blocks(spark, data):
    result = blocking.resample_blocks(spark, data)
    assert_schema(result, "pair_id bigint, block_id int, draws int")
    assert_rows(
        result.drop("draws"),
        [(r["pair_id"], r["pair_id"] % 10) for r in read_rows(data, "labelled_pairs")],
    )
    block_draws = {row[1:] for row in collect_rows(result)}
    draws = [count for _, count in block_draws]
    assert len(block_draws) == len({block for block, _ in block_draws})
    assert len(set(draws)) > 1 and all(3 <= count <= 70 for count in draws)
    assert 19.5 <= np.mean(draws) <= 41
