"""Arithmetic on ``array<double>`` columns.

A null vector gives a null result and a null element a null element. NaN, infinities and overflow
follow IEEE arithmetic. Unequal lengths never fail a job; ``same_length`` flags them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    expr,
    least,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from slopewise.errors import require_positive
from slopewise.functions.checks import is_finite
from slopewise.functions.expressions import MAX_UNROLLED_WIDTH, double_sql


def vec_literal(values: Sequence[float]) -> Column:
    """Create a literal ``array<double>`` column."""
    return expr(f"cast(array({', '.join(map(double_sql, values))}) AS array<double>)")


def same_length(left: Column | str, right: Column | str) -> Column:
    """Return whether two vectors have the same length, or null if either is null."""
    return array_size(left) == array_size(right)


def vec_scale(vector: Column | str, factor: Column | str | float) -> Column:
    """Multiply each element by ``factor``. Return null if the factor is null."""
    factor = col(factor) if isinstance(factor, str) else lit(factor)
    return when(factor.isNotNull(), transform(vector, lambda element: element * factor))


def vec_dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product over the length of the shorter vector, summing left to right."""
    min_length = least(array_size(left), array_size(right))
    products = F.slice(zip_with(left, right, lambda a, b: a * b), 1, min_length)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def vec_add(left: Column | str, right: Column | str) -> Column:
    """Return element-wise ``left + right``, truncated to the length of ``left``, or null if ``right`` is shorter."""
    return _zip_to_left_length(left, right, lambda a, b: a + b)


def vec_sub(left: Column | str, right: Column | str) -> Column:
    """Return element-wise ``left - right``, truncated to the length of ``left``, or null if ``right`` is shorter."""
    return _zip_to_left_length(left, right, lambda a, b: a - b)


def vec_normalization(vector: Column | str, eps: float = 1e-8) -> Column:
    """Return a struct of ``divisor``, equal to ``sqrt(dot(v, v) + eps)``, and ``result``, the vector divided by it.

    ``eps`` avoids division by zero, so a zero vector stays zero. The struct is null unless ``dot(v, v)`` is finite.
    """
    require_positive("eps", eps)

    def normalize(squared_norm: Column) -> Column:
        divisor = sqrt(squared_norm + eps)
        result = transform(vector, lambda element: element / divisor)
        return when(
            is_finite(squared_norm),
            struct(divisor.alias("divisor"), result.alias("result")),
        )

    return aggregate(
        vector, lit(0.0), lambda acc, element: acc + element * element, normalize
    )


def vec_normalize(vector: Column | str, eps: float = 1e-8) -> Column:
    """Scale the vector to approximately unit L2 norm; see ``vec_normalization``."""
    return vec_normalization(vector, eps)["result"]


def weighted_sum(vector_col: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of ``vector_col`` and ``weights``, which must have the same length."""
    if len(weights) > MAX_UNROLLED_WIDTH:
        return vec_dot(vector_col, vec_literal(weights))
    return expr(
        " + ".join(
            f"get(`{vector_col}`, {j}) * {double_sql(w)}" for j, w in enumerate(weights)
        )
    )


def _zip_to_left_length(
    left: Column | str, right: Column | str, operation: Callable
) -> Column:
    length = array_size(left)
    return when(
        array_size(right) >= length,
        F.slice(zip_with(left, right, operation), 1, length),
    )
