"""Deterministic Poisson sampling from a seed and a key.

``DataFrame.sample`` depends on a table's physical layout. This module hashes the key to a uniform
value and converts it to a count by inverse transform sampling, so reruns and task retries always
produce the same sample.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from slopewise.errors import require_positive
from slopewise.functions.expressions import double_sql

UNIFORM_BITS = 52

TAIL = 9
"""Tail cutoff: counts over ``TAIL * (sqrt(mean) + 1)`` from the mean are too rare for the uniform values to resolve."""

MAX_UNROLLED_COUNTS = 256
"""Maximum length of a CDF table that is unrolled into a binary search expression."""


def keyed_uniform(seed: int, *key: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), independent across seeds and keys."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), *key), 64 - UNIFORM_BITS
    )
    return (bits + 0.5) * 2.0**-UNIFORM_BITS


def poisson_cdf_table(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the CDF values starting at that count."""
    require_positive("the mean number of draws", mean)
    max_deviation = TAIL * (math.sqrt(mean) + 1)
    min_count = max(0, int(mean - max_deviation))
    log_ratios = np.log(mean / np.arange(min_count + 1, int(mean + max_deviation) + 1))
    unnormalized_cdf = np.cumsum(np.exp(np.cumsum(np.append(0.0, log_ratios))))
    return min_count, unnormalized_cdf[:-1] / unnormalized_cdf[-1]


def poisson(uniform_col: str, mean: float) -> Column:
    """Map the uniform values in ``uniform_col`` to Poisson counts with the given mean."""
    min_count, cdf = poisson_cdf_table(mean)
    if len(cdf) > MAX_UNROLLED_COUNTS:
        cdf_sql = ", ".join(map(double_sql, cdf))
        return expr(
            f"{min_count} + size(filter(array({cdf_sql}), chance -> chance < `{uniform_col}`))"
        )

    def bisect_sql(low: int, high: int) -> str:
        if low == high:
            return str(min_count + low)
        mid = (low + high) // 2
        return f"if({double_sql(cdf[mid])} < `{uniform_col}`, {bisect_sql(mid + 1, high)}, {bisect_sql(low, mid)})"

    return expr(bisect_sql(0, len(cdf)))
