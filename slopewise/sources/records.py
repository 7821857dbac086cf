"""Typed records: schema enforcement for tables, and parsing of text lines into typed columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr
from pyspark.sql.types import StructType

from slopewise.functions import is_finite
from slopewise.sources.examples import (
    Examples,
    Screening,
    column_names,
    from_columns,
    extract_valid_examples,
)

RECORD_FIELDS = ("x1", "x2", "y")

# A decimal number with optional sign, exponent and surrounding spaces. Stricter than a cast,
# which also accepts "NaN", "1.5d", ".5" and tabs.
NUMBER_PATTERN = " *[+-]?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)? *"


def from_records(
    table: DataFrame,
    schema: StructType | str,
    label: str,
    key: str | Sequence[str] = (),
) -> Examples:
    """Build examples from records matching ``schema``. Every field except the key and label is a feature.

    Raises if a field is missing or cannot be safely cast to its declared type.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [name for name in struct.names if name not in table.columns]
    if missing:
        raise ValueError(f"the table lacks the declared fields {', '.join(missing)}")
    try:
        records = table.to(struct)
    except AnalysisException as exc:
        raise TypeError(
            f"the table does not hold records of the type {struct.simpleString()}"
        ) from exc
    features = [
        name for name in struct.names if name not in (label, *column_names(key))
    ]
    return from_columns(records, features, label, key)


def parse_lines(
    lines_df: DataFrame, line: str = "raw_line", fields: Sequence[str] = RECORD_FIELDS
) -> Screening:
    """Parse comma-separated lines into one double column per field and attach validation checks.

    The rejection reasons are ``blank``, ``field_count`` and ``bad_number``. Quoting is not
    supported, and only plain spaces may surround a number.
    """
    line_col = f"`{line}`"
    # \z, unlike $, does not match before a trailing newline.
    well_formed = rf"{line_col} RLIKE r'\A{','.join([NUMBER_PATTERN] * len(fields))}\z'"
    field_exprs = ", ".join(
        f"double(get(_fields, {j})) AS `{name}`" for j, name in enumerate(fields)
    )
    # The generator blocks predicate pushdown, so the checks reuse the parsed values instead of reparsing.
    parsed_df = (
        lines_df.selectExpr(
            "*", f"if({well_formed}, split({line_col}, ','), NULL) AS _fields"
        )
        .selectExpr("*", f"struct({field_exprs}) AS _record")
        .selectExpr("* EXCEPT (_fields, _record)", "inline(array(_record))")
    )
    is_parsed = col(fields[0]).isNotNull()
    checks = {
        "blank": is_parsed | expr(f"trim({line_col}) != ''"),
        "field_count": is_parsed
        | expr(f"size(split({line_col}, ',')) = {len(fields)}"),
        "bad_number": reduce(operator.and_, map(is_finite, fields)),
    }
    return Screening(parsed_df, checks, raw=lines_df)


def from_lines(
    lines_df: DataFrame,
    key: str | Sequence[str] = (),
    line: str = "raw_line",
    fields: Sequence[str] = RECORD_FIELDS,
) -> Examples:
    """Build examples from lines of comma-separated numbers, using the last field as the label."""
    *features, label = fields
    screening = parse_lines(lines_df, line, fields)
    return extract_valid_examples(
        screening, array(*features), col(label), len(features), key
    )
