"""Helpers for building unrolled SQL expressions.

Spark interprets higher-order array functions row by row, but uses codegen for plain arithmetic. Short
vectors and small lookup tables are therefore unrolled into a SQL string, which is also parsed in a
single call regardless of the number of terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

MAX_UNROLLED_WIDTH = 32
"""Maximum vector length for which arithmetic is unrolled."""


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without loss of precision."""
    return f"double('{float(value)!r}')"
