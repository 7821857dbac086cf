"""Test helpers for reading, writing and comparing tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slopewise.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows without Spark."""
    columns = [field.split()[0] for field in SCHEMAS[table].split(", ")]
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=columns).to_pylist()


def add_file(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> str:
    """Append the rows to a table as a new Parquet file and return the data directory."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(", "))
        ]
    )
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, with timestamps in UTC."""
    return _to_tuples(df.toArrow())


def assert_schema(df: DataFrame, schema: str) -> None:
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], rel: float = 1e-9, tiny: float = 1e-12
) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order.

    Doubles are compared with relative tolerance ``rel`` and absolute tolerance ``tiny``.
    """
    actual, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (collect_rows(df), expected)
    )
    assert len(actual) == len(
        expected_rows
    ), f"{len(actual)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual, expected_rows):
        assert _is_close(
            row, expected_row, rel, tiny
        ), f"{row} instead of {expected_row}"


def assert_table(
    df: DataFrame, schema: str, expected: Iterable[Sequence], **tolerance: float
) -> None:
    assert_schema(df, schema)
    assert_rows(df, expected, **tolerance)


def assert_matches_sql(
    df: DataFrame, schema: str, data_dir: str, sql: str, **tolerance: float
) -> None:
    """Assert that the DataFrame matches the result of running ``sql`` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert expected.column_names == df.columns
    assert_table(df, schema, _to_tuples(expected), **tolerance)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [_normalize_value(row) for row in table.to_pylist()]


def _normalize_value(value):
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float | tuple)]), repr(
        row
    )


def _is_close(actual, expected, rel: float, tiny: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, tiny) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=tiny) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
