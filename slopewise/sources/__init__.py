"""Data sources: table readers with explicit schemas, and adapters that turn any table into validated examples."""

from slopewise.sources.examples import (
    Examples,
    Screening,
    from_columns,
    from_keyed_rdd,
    from_pair_rdd,
    from_pairs,
)
from slopewise.sources.records import from_lines, from_records
from slopewise.sources.synthetic import linear_table
from slopewise.sources.tables import read_stream, read_table

__all__ = [
    "Examples",
    "Screening",
    "from_columns",
    "from_keyed_rdd",
    "from_lines",
    "from_pair_rdd",
    "from_pairs",
    "from_records",
    "linear_table",
    "read_stream",
    "read_table",
]
