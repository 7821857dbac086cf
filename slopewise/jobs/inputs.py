"""Readers for the examples and models that the built-in jobs load from the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slopewise.functions import is_finite
from slopewise.operators.source_models import SourceModels
from slopewise.sources import (
    Examples,
    Screening,
    from_columns,
    from_lines,
    from_pairs,
    read_table,
)
from slopewise.sources.examples import extract_valid_examples

POINT_FEATURES = ("x1", "x2")
PAIR_WIDTH = 8
WIDE_WIDTH = 512

SMALL_BLOCK_SPAN = 1000
"""Number of consecutive ids per block when many small blocks are trained in parallel."""

POINT_WEIGHT_EXPRS = ("get(weights, 0) AS w1", "get(weights, 1) AS w2")
"""SQL expressions that flatten a two-feature model's weights into columns."""


def as_point_examples(points: DataFrame) -> Examples:
    """Convert batch or streaming flat points to examples with features ``(x1, x2)`` and label ``y``."""
    return from_columns(points, POINT_FEATURES, "y", key="point_id")


def point_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Read examples from ``flat_points``."""
    return as_point_examples(read_table(spark, data_dir, "flat_points")).from_files()


def pair_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Read examples from ``labelled_pairs``."""
    return from_pairs(
        read_table(spark, data_dir, "labelled_pairs"), PAIR_WIDTH, key="pair_id"
    ).from_files()


def wide_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Read examples from ``wide_pairs``."""
    return from_pairs(
        read_table(spark, data_dir, "wide_pairs"), WIDE_WIDTH, key="wide_id"
    ).from_files()


def read_record_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Parse examples from the text lines in ``raw_records``."""
    return from_lines(read_table(spark, data_dir, "raw_records"), key="record_id")


def read_revenue_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Read examples from ``lineitem`` for predicting discounted revenue from an intercept, price and discount.

    All values are scaled to about 1. Line items have no unique key, so these examples are unordered.
    """
    checks = {
        "bad_price": is_finite("l_extendedprice"),
        "bad_discount": is_finite("l_discount"),
    }
    return extract_valid_examples(
        Screening(read_table(spark, data_dir, "lineitem"), checks),
        features=expr("array(1D, l_extendedprice / 100000, 10 * l_discount)"),
        label=expr("l_extendedprice * (1 - l_discount) / 100000"),
        width=3,
        key=(),
    )


def source_models(spark: SparkSession, data_dir: str) -> SourceModels:
    """Read the model versions for the flat points from ``source_models``."""
    return SourceModels(read_table(spark, data_dir, "source_models"), POINT_FEATURES)


# DuckDB SQL equivalents of these inputs, used in the reference queries that job results are tested against.

VALID_POINTS_SQL = (
    "(SELECT * FROM flat_points WHERE isfinite(x1) AND isfinite(x2) AND isfinite(y))"
)


def is_vector_sql(column: str, width: int) -> str:
    """Build a SQL predicate that checks that the column holds exactly ``width`` finite numbers."""
    return f"(len({column}) = {width} AND len(list_filter({column}, lambda v: isfinite(v))) = {width})"


VALID_PAIRS_SQL = f"(SELECT * FROM labelled_pairs WHERE {is_vector_sql('features', PAIR_WIDTH)} AND isfinite(label))"

VALID_MODELS_SQL = f"(SELECT * FROM source_models WHERE {is_vector_sql('weights', len(POINT_FEATURES))})"

CURRENT_MODELS_SQL = f"""(
    SELECT * FROM {VALID_MODELS_SQL}
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY saved_at DESC, model_id DESC) = 1)"""
