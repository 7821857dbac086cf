"""Tests for source mixing targets, quotas and sampling probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from slopewise.frames import create_local_df
from slopewise.llm.mixing import mix, plan_mix, assign_cyclic_weights
from tests.llm.helpers import collect_by_id, generate_words, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def weights(spark, weight_by_source):
    return create_local_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, as_if_large):
    sorted_sources = [
        "",
        "B",
        "a10",
        "a2",
        *(f"m{index:03d}" for index in range(50)),
        "\uffff",
        "😀",
        None,
    ]
    df = table(
        spark, [(0, "", source) for source in sorted_sources * 2], DOCUMENT_SCHEMA
    )
    assert dict(assign_cyclic_weights(df, (5, 2, 1)).collect()) == dict(
        zip(sorted_sources, (5, 2, 1) * 19)
    )


def test_capped_targets_are_redistributed_and_met_within_tolerance(spark, small_blocks):
    rng = random.Random(0)
    sources = rng.choices(["a", "b", "c", None], [1, 2, 12, 5], k=3000)
    sizes = [int(rng.lognormvariate(3, 1)) for _ in sources]
    rows = [
        (doc_id, " ".join(generate_words(sizes[doc_id], doc_id)), sources[doc_id])
        for doc_id in range(3000)
    ]
    totals = Counter()
    for source, size in zip(sources, sizes):
        totals[source] += size
    # The null source reaches its cap only after a and b are capped.
    targets = {source: 2 * totals[source] for source in ("a", "b", None)}
    targets["c"] = 1.5 * totals.total() - sum(targets.values())
    weights_df = weights(spark, {"a": 5, "b": 2, "c": 1, None: 1})
    plan = collect_by_id(plan_mix(table(spark, rows, DOCUMENT_SCHEMA), weights_df))
    sampled_sizes = Counter()
    for doc_id, row in plan.items():
        assert (row.size, row.source_size, row.target) == (
            sizes[doc_id],
            totals[row.source],
            targets[row.source],
        )
        assert row.taken == row.copies * row.size
        assert row.copies in ((1, 2) if row.size else (0,))
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.002)
    assert (
        collect_by_id(
            plan_mix(
                table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5), weights_df
            )
        )
        == plan
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    df = table(spark, [(doc_id, "x y", "s") for doc_id in range(8000)], DOCUMENT_SCHEMA)
    weights_df = weights(spark, {"s": 1})
    samples = []
    for seed in (1, 2):
        plan = plan_mix(
            df, weights_df, budget=0.4, merit=col("doc_id") % 2, seed=seed
        ).collect()
        samples.append({row.doc_id for row in plan if row.copies})
        assert sorted({round(row.chance, 9) for row in plan}) == [0.28, 0.52]
        assert len(samples[-1]) == 3200
        assert sum(doc_id % 2 for doc_id in samples[-1]) == pytest.approx(
            0.52 * 4000, abs=90
        )
    assert samples[0] != samples[1]


def test_single_source_of_identical_documents_is_ranked_without_skew(
    spark, as_if_large
):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'x y' AS text", "'s' AS source"
    )
    rows = (
        plan_mix(df, weights(spark, {"s": 1}))
        .select("copies", spark_partition_id())
        .collect()
    )
    assert sum(copies for copies, _ in rows) == 30_000
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 5000


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "w " * 100_000, "a"),
        (4, "x", None),
        (5, "y", "unweighted"),
    ]
    df = table(spark, [*rows, rows[3], (None, "z", "a")], DOCUMENT_SCHEMA)
    weights_df = weights(spark, {"a": 1, "empty": 1, None: 1, "absent": 1})
    assert {
        doc_id: row[1:5]
        for doc_id, row in collect_by_id(plan_mix(df, weights_df, budget=9)).items()
    } == {
        1: (0, 100_000, 200_000, 0),
        2: (0, 0, 0, 0),
        3: (100_000, 100_000, 200_000, 200_000),
        4: (1, 1, 2, 2),
        5: (1, 1, 0, 0),
    }
    mixed_df = mix(df, weights_df, budget=9)
    assert mixed_df.columns == df.columns
    assert sorted(row.doc_id for row in mixed_df.collect()) == [3, 3, 4, 4]


def test_empty_input(spark):
    df = table(spark, [], DOCUMENT_SCHEMA)
    assert mix(df, assign_cyclic_weights(df, (1,))).count() == 0
