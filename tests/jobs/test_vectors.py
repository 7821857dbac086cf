import pytest

from slopewise.jobs import vectors
from tests.helpers import assert_matches_sql

JOBS = {
    vectors.vec_scale: ("result array<double>", vectors.SCALED_VECTORS_SQL),
    vectors.vec_dot: ("dot double, same_length boolean", vectors.DOT_PRODUCTS_SQL),
    vectors.vec_add: (
        "result array<double>, same_length boolean",
        vectors.VECTOR_SUMS_SQL,
    ),
    vectors.vec_sub: (
        "result array<double>, same_length boolean",
        vectors.VECTOR_DIFFERENCES_SQL,
    ),
    vectors.vec_normalize: (
        "divisor double, result array<double>",
        vectors.NORMALIZED_VECTORS_SQL,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_vector_arithmetic_matches_sql_exactly(spark, data, job):
    columns, sql = JOBS[job]
    assert_matches_sql(
        job(spark, data), f"operand_id bigint, {columns}", data, sql, rel=0, tiny=0
    )
