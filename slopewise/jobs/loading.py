"""Jobs that load raw input into tables of examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise import sources
from slopewise.jobs.inputs import (
    PAIR_WIDTH,
    POINT_FEATURES,
    VALID_POINTS_SQL,
    is_vector_sql,
    pair_examples,
)
from slopewise.sinks import LoadedTables, OutputFolder, set_aside
from slopewise.sources.records import NUMBER_PATTERN, RECORD_FIELDS, parse_lines
from slopewise.sources.tables import SCHEMAS, read_table, table_path


def linear_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many noise-free rows as ``flat_points`` has, to test a cluster on data with a known solution."""
    return sources.linear_table(
        spark, read_table(spark, data_dir, "flat_points").count()
    )


def from_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ``labelled_pairs`` into a table of examples and quarantine invalid pairs with a rejection reason.

    Returns every pair's ``status``, with its features and label if it was accepted.
    """
    loaded_df = pair_tables(OutputFolder(spark, output)).load(
        pair_examples(spark, data_dir).screening
    )
    accepted_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in ("features", "label")
    )
    return loaded_df.selectExpr("pair_id", "status", *accepted_exprs)


def from_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lines of ``raw_records`` into a typed table and quarantine those that do not match its schema.

    Returns every line's ``status``, with its three numeric fields if it was accepted.
    """
    parsed_lines = parse_lines(read_table(spark, data_dir, "raw_records"))
    return (
        record_tables(OutputFolder(spark, output))
        .load(parsed_lines)
        .select("record_id", "status", *RECORD_FIELDS)
    )


def to_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert ``flat_points`` to examples with the features ``[1, x1, x2]`` and quarantine invalid rows."""
    # Infer the schema from the files: an explicit schema would fill a missing column with nulls.
    points_df = spark.read.parquet(table_path(data_dir, "flat_points"))
    examples = sources.from_columns(
        points_df, POINT_FEATURES, "y", key="point_id", intercept=True
    )
    set_aside(examples.screening, OutputFolder(spark, output) if output else None)
    return examples.rows.select("point_id", "features", "label")


def pair_tables(folder: OutputFolder) -> LoadedTables:
    """Return the target tables for loading pairs."""
    return LoadedTables(folder, SCHEMAS["labelled_pairs"], SCHEMAS["labelled_pairs"])


def record_tables(folder: OutputFolder, streamed: bool = False) -> LoadedTables:
    """Return the target tables for loading text lines."""
    parsed_schema = "record_id bigint, file_name string, x1 double, x2 double, y double"
    return LoadedTables(folder, parsed_schema, SCHEMAS["raw_records"], streamed)


LINEAR_TABLE_SQL = """
SELECT i, i::DOUBLE AS x1, (i + 5)::DOUBLE AS x2, (5 * i + 2)::DOUBLE AS y
FROM (SELECT row_number() OVER () AS i FROM flat_points)"""

PAIR_STATUS_SQL = f"""
SELECT pair_id, status, if(status = 'ok', features, NULL) AS features, if(status = 'ok', label, NULL) AS label
FROM (
    SELECT *, CASE WHEN features IS NULL THEN 'no_features'
                   WHEN len(features) != {PAIR_WIDTH} THEN 'wrong_length'
                   WHEN NOT {is_vector_sql("features", PAIR_WIDTH)} THEN 'bad_feature'
                   WHEN label IS NULL OR NOT isfinite(label) THEN 'bad_label'
                   ELSE 'ok' END AS status
    FROM labelled_pairs)"""

PARSED_LINES_SQL = f"""(
    SELECT *,
           string_split(raw_line, ',') AS fields,
           list_transform(
               fields, lambda f: if(regexp_full_match(f, '{NUMBER_PATTERN}'), try_cast(f AS DOUBLE), NULL)
           ) AS numbers,
           CASE WHEN raw_line IS NULL OR regexp_full_match(raw_line, ' *') THEN 'blank'
                WHEN len(fields) != 3 THEN 'field_count'
                WHEN NOT {is_vector_sql("numbers", 3)} THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM raw_records)"""

RECORD_STATUS_SQL = f"""
SELECT record_id, status, record[1] AS x1, record[2] AS x2, record[3] AS y
FROM (SELECT *, if(status = 'ok', numbers, NULL) AS record FROM {PARSED_LINES_SQL})"""

POINT_EXAMPLES_SQL = (
    f"SELECT point_id, [1, x1, x2] AS features, y AS label FROM {VALID_POINTS_SQL}"
)
