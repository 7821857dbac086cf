import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import avg, var_pop

from slopewise import functions as fn
from slopewise.frames import create_local_df
from slopewise.functions.poisson import poisson_cdf_table
from slopewise.operators.sampling import resample_blocks, resample_rows
from tests.helpers import assert_rows, collect_rows


def test_vector_arithmetic_matches_known_values(spark):
    df = create_local_df(
        spark,
        [([5, 2, 5], [2, 1, 1]), ([10, 55, 5], [5, 5, 1])],
        "x array<double>, y array<double>",
    )
    result_df = df.select(
        fn.vec_scale("x", 10),
        fn.vec_dot("x", "y"),
        fn.vec_add("x", "y"),
        fn.vec_sub("x", "y"),
    )
    assert collect_rows(result_df) == [
        ((50, 20, 50), 17, (7, 3, 6), (3, 1, 4)),
        ((100, 550, 50), 330, (15, 60, 6), (5, 50, 4)),
    ]


@pytest.mark.parametrize("width", [3, 100])
def test_weighted_sum_adds_left_to_right_at_any_width(spark, width):
    vector = [1e16, 1.0, -1e16] + [0.25] * (width - 3)
    df = create_local_df(spark, [(vector,)], "x array<double>")
    assert df.select(fn.weighted_sum("x", [1.0] * width)).first()[0] == 0.25 * (
        width - 3
    )


def test_vector_validation_rejects_invalid_vectors(spark):
    invalid = [[1.0, value] for value in (None, math.nan, math.inf, -math.inf)] + [
        [None, None],
        None,
    ]
    df = create_local_df(
        spark,
        enumerate([[1e308, -1e308], [], [0.0], *invalid]),
        "id int, x array<double>",
    )
    assert collect_rows(df.where(fn.all_finite("x")).select("id")) == [(0,), (1,), (2,)]
    assert collect_rows(df.where(fn.is_vector("x", 2)).select("id")) == [(0,)]


def test_block_assignment_handles_negative_and_large_keys(spark):
    keys = [-(2**63), -1001, -1000, -1, 0, 999, 2**53 + 1, 2**63 - 1]
    df = create_local_df(spark, [(key,) for key in keys], "key bigint")
    blocks_df = df.select(fn.modulo_block("key", 10), fn.range_block("key", 1000))
    assert collect_rows(blocks_df) == [(key % 10, key // 1000) for key in keys]


def test_day_and_hour_truncate_in_utc_including_before_1970(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 45, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    df = create_local_df(
        spark, [(timestamp,) for timestamp in timestamps], "at timestamp"
    )
    assert collect_rows(df.select(fn.utc_day("at"), fn.utc_hour("at"))) == [
        (date(2025, 3, 3), datetime(2025, 3, 3, 23, tzinfo=UTC)),
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC)),
    ]


@pytest.mark.parametrize("mean", [1e-9, 0.3, 30, 5000, 1e10])
def test_poisson_cdf_table_has_expected_mean_and_variance(mean):
    min_count, cdf = poisson_cdf_table(mean)
    pmf = np.diff([0, *cdf, 1])
    deviations = min_count + np.arange(len(pmf)) - mean
    assert pmf @ deviations == pytest.approx(0, abs=1e-6 * math.sqrt(mean))
    assert pmf @ deviations**2 == pytest.approx(mean, rel=1e-6)


@pytest.mark.parametrize("mean", [0.3, 30, 1000])
def test_draws_follow_poisson_distribution(spark, mean):
    n_rows = 20_000
    average, variance = (
        resample_rows(spark.range(n_rows), "id", mean)
        .agg(avg("draws"), var_pop("draws"))
        .first()
    )
    assert average == pytest.approx(mean, abs=5 * math.sqrt(mean / n_rows))
    assert variance == pytest.approx(mean, rel=0.06)


def test_draws_are_independent_of_partitioning_and_other_rows(spark):
    expected = collect_rows(resample_rows(spark.range(100, numPartitions=1), "id", 30))
    assert_rows(
        resample_rows(spark.range(500).repartition(7), "id", 30).where("id < 100"),
        expected,
    )


@pytest.mark.parametrize("resample", [resample_rows, resample_blocks])
def test_expanded_resample_emits_one_row_per_draw(spark, resample):
    draws_df = (
        resample(spark.range(50), "id", 1.0).where("draws > 0").select("id", "draws")
    )
    assert_rows(
        resample(spark.range(50), "id", 1.0, expand=True).groupBy("id").count(),
        collect_rows(draws_df),
    )
