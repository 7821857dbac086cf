import pytest

from slopewise import OutputFolder
from slopewise.jobs import loading
from tests import by_hand
from tests.helpers import add_file, assert_matches_sql, assert_rows, read_rows

EXACT_TOLERANCE = {"rel": 0, "tiny": 0}


def test_linear_table(spark, data):
    schema = "i bigint, x1 double, x2 double, y double"
    assert_matches_sql(
        loading.linear_table(spark, data),
        schema,
        data,
        loading.LINEAR_TABLE_SQL,
        **EXACT_TOLERANCE,
    )


def test_linear_table_handles_empty_input(spark, tmp_path):
    assert (
        loading.linear_table(spark, add_file(tmp_path, "flat_points", [])).count() == 0
    )


def test_from_pairs(spark, data, tmp_path):
    result = loading.from_pairs(spark, data, str(tmp_path))
    schema = "pair_id bigint, status string, features array<double>, label double"
    assert_matches_sql(result, schema, data, loading.PAIR_STATUS_SQL, **EXACT_TOLERANCE)

    tables = loading.pair_tables(OutputFolder(spark, str(tmp_path)))
    valid_ids = {example.key for example in by_hand.pairs(data)}
    rows = [tuple(row.values()) for row in read_rows(data, "labelled_pairs")]
    assert_rows(
        tables.examples(),
        [row for row in rows if row[0] in valid_ids],
        **EXACT_TOLERANCE,
    )
    assert_rows(
        tables.quarantine().drop("status"),
        [row for row in rows if row[0] not in valid_ids],
        **EXACT_TOLERANCE,
    )


def test_from_records(spark, data, tmp_path):
    result = loading.from_records(spark, data, str(tmp_path))
    schema = "record_id bigint, status string, x1 double, x2 double, y double"
    assert_matches_sql(
        result, schema, data, loading.RECORD_STATUS_SQL, **EXACT_TOLERANCE
    )

    tables = loading.record_tables(OutputFolder(spark, str(tmp_path)))
    examples = by_hand.records(data)
    assert_rows(
        tables.examples(),
        [(e.key, e.row["file_name"], *e.x, e.y) for e in examples],
        **EXACT_TOLERANCE,
    )
    valid_ids = {example.key for example in examples}
    rejected = [
        tuple(row.values())
        for row in read_rows(data, "raw_records")
        if row["record_id"] not in valid_ids
    ]
    assert_rows(tables.quarantine().drop("status"), rejected)


def test_reload_overwrites_output_tables(spark, sample_dir, tmp_path):
    loading.from_records(spark, sample_dir, str(tmp_path / "out"))
    assert (
        loading.from_records(
            spark, add_file(tmp_path, "raw_records", []), str(tmp_path / "out")
        ).count()
        == 0
    )


def test_to_examples(spark, data):
    schema = "point_id bigint, features array<double>, label double"
    assert_matches_sql(
        loading.to_examples(spark, data),
        schema,
        data,
        loading.POINT_EXAMPLES_SQL,
        **EXACT_TOLERANCE,
    )


@pytest.mark.parametrize(
    ("columns", "error"),
    [
        (("1D AS x1", "1D AS y"), ValueError),
        (("1D AS x1", "1D AS x2", "'1' AS y"), TypeError),
    ],
)
def test_to_examples_rejects_missing_and_non_numeric_columns(
    spark, tmp_path, columns, error
):
    spark.range(1).selectExpr("id AS point_id", *columns).write.parquet(
        f"{tmp_path}/flat_points.parquet"
    )
    with pytest.raises(error):
        loading.to_examples(spark, str(tmp_path))
