"""Column functions built from native Spark expressions, so they need no Python workers."""

from slopewise.functions.checks import all_finite, is_finite, is_vector
from slopewise.functions.keys import (
    hash_block,
    modulo_block,
    range_block,
    utc_day,
    utc_hour,
)
from slopewise.functions.poisson import keyed_uniform, poisson
from slopewise.functions.vectors import (
    same_length,
    vec_add,
    vec_dot,
    vec_literal,
    vec_normalization,
    vec_normalize,
    vec_scale,
    vec_sub,
    weighted_sum,
)

__all__ = [
    "all_finite",
    "hash_block",
    "is_finite",
    "is_vector",
    "keyed_uniform",
    "modulo_block",
    "poisson",
    "range_block",
    "same_length",
    "utc_day",
    "utc_hour",
    "vec_add",
    "vec_dot",
    "vec_literal",
    "vec_normalization",
    "vec_normalize",
    "vec_scale",
    "vec_sub",
    "weighted_sum",
]
