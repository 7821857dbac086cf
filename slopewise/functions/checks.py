"""Validation predicates for numeric and vector columns.

Each predicate follows SQL three-valued logic: true for valid values and false *or null* otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, coalesce, lit, size


def is_finite(number: Column | str) -> Column:
    """Return true unless the number is null, NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def all_finite(vector: Column | str) -> Column:
    """Return true unless the vector is null or contains a null, NaN or infinite element."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    return ~array_contains(vector, -math.inf) & (
        coalesce(array_max(vector), lit(0.0)) < math.inf
    )


def is_vector(vector: Column | str, width: int) -> Column:
    """Return true if the vector has exactly ``width`` elements, all finite."""
    return (size(vector) == width) & all_finite(vector)
