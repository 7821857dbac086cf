"""Scalability tests: balanced partitions under skew, efficient query plans, and safe task retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from slopewise import (
    Adagrad,
    BlockBatch,
    MiniBatch,
    Momentum,
    Normalized,
    Sgd,
    Trainer,
    fit_groups,
    from_columns,
)
from slopewise.jobs import blocking, gradients, loading, per_source, vectors
from slopewise.operators.averaging import fit_averaged
from slopewise.plans import joins, layout, relay
from slopewise.plans.pieces import PartitionedExamples
from tests.generated import random_examples
from tests.helpers import assert_rows, collect_rows, session_settings

N_ROWS = 60_000


@pytest.fixture(scope="module", params=["in_many_partitions", "in_one_file"])
def skewed(spark, request, tmp_path_factory):
    """Return skewed examples: a third are duplicates of one row in a hot group, and a sixth have a null group key."""
    df = spark.range(N_ROWS, numPartitions=40).selectExpr("if(id % 3 = 0, 0, id) AS id")
    df = df.selectExpr(
        "id", "if(id % 6 = 1, NULL, id % 999) AS source", "sin(id) AS x", "cos(id) AS y"
    )
    if request.param == "in_many_partitions":
        return from_columns(df, ["x"], "y", key="id")
    path = str(tmp_path_factory.mktemp("skewed") / "table")
    df.repartition(1).sortWithinPartitions("id").write.parquet(path)
    return from_columns(spark.read.parquet(path), ["x"], "y", key="id").from_files()


def largest_partition_share(df):
    """Return the row count of the largest partition as a fraction of N_ROWS."""
    return max(Counter(collect_rows(df.select(spark_partition_id()))).values()) / N_ROWS


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_sort_spreads_hot_key_duplicates_across_partitions(skewed, monkeypatch):
    monkeypatch.setattr(layout, "SORT_VALUES", 2 * N_ROWS // 8)
    assert largest_partition_share(PartitionedExamples.by_key(skewed).rows) < 0.2
    assert (
        largest_partition_share(PartitionedExamples.by_group(skewed, ["source"]).rows)
        < 0.2
    )


def test_sort_tasks_scale_with_input_regardless_of_shuffle_partitions(
    spark, skewed, monkeypatch
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert layout.sort_tasks(skewed) == spark.sparkContext.defaultParallelism
        monkeypatch.setattr(layout, "SORT_VALUES", 100)
        assert layout.sort_tasks(skewed) == 2 * N_ROWS / 100
        monkeypatch.setattr(layout, "SORT_VALUES", 1)
        assert layout.sort_tasks(skewed) == 2 * N_ROWS


@pytest.mark.parametrize("n_rows", [10_000, 80_000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch, n_rows):
    monkeypatch.setattr(layout, "SORT_VALUES", 2000)
    examples = from_columns(
        spark.range(0, n_rows, numPartitions=n_rows // 500), ["id"], "id", key="id"
    )
    for partitioned in (
        PartitionedExamples.as_stored(examples),
        PartitionedExamples.by_key(examples),
    ):
        assert largest_partition_share(partitioned.rows) * N_ROWS <= 2000


def test_hot_group_spans_partitions_for_parallelizable_optimizers(skewed, monkeypatch):
    measurements = []
    sequential_runs = []
    summarize = PartitionedExamples.summarize
    run = relay.SequentialGroupTrainer.run

    def summarize_spy(partitioned, summaries):
        measurements.append((len(summaries), largest_partition_share(partitioned.rows)))
        return summarize(partitioned, summaries)

    monkeypatch.setattr(PartitionedExamples, "summarize", summarize_spy)
    monkeypatch.setattr(
        relay.SequentialGroupTrainer,
        "run",
        lambda *args: sequential_runs.extend(args[1].values()) or run(*args),
    )
    fit_groups(skewed, "source", [Sgd(), Momentum(), Normalized()], with_loss=True)
    ((n_summaries, share),) = measurements
    assert n_summaries == 3 and share < 0.2
    assert [spec.rule for spec in sequential_runs] == [Normalized()]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_avoids_skew_when_table_is_too_large_to_broadcast(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(0, 999, 2).selectExpr("id AS source", "-id AS value")
    df = skewed.rows_to_spread.drop("features")
    joined_df = joins.lookup_join(
        df, lookup_df, ["source"], how, n_entries=500, entry_size=2
    )
    assert largest_partition_share(joined_df) < 0.2
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(df.join(lookup_df, "source", how))
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, capsys):
    df = lookup_df = spark.range(5)
    small_join, large_join = (
        joins.lookup_join(df, lookup_df, ["id"], "left", n, 1)
        for n in (5, joins.BROADCAST_VALUES)
    )
    assert "_salt" not in get_query_plan(
        small_join, capsys
    ) and "SortMergeJoin" in get_query_plan(large_join, capsys)


def test_large_group_is_split_across_packed_rows(skewed, monkeypatch):
    monkeypatch.setattr(relay, "SHORT_VALUES", 2000)
    monkeypatch.setattr(relay, "LEG_VALUES", 4000)
    examples = skewed.where("source IS NOT NULL")
    with relay.group_relay(examples, "source") as groups:
        sizes = [
            n_rows
            for packed_df in (groups.short, groups.long.rows)
            for (n_rows,) in collect_rows(packed_df[["n_rows"]])
        ]
    assert sum(sizes) == examples.rows.count() and max(sizes) <= 2000


def test_as_of_join_finds_effective_version_across_pages(spark, as_if_large):
    versions_df = spark.range(100).selectExpr(
        "1 AS source", "id div 2 * 10 AS since", "id AS number"
    )
    df = spark.range(-5, 505, 5).selectExpr("1 AS source", "id AS at")
    joined_df = joins.as_of_join(
        df, versions_df, "source", "at", ["since", "number"], 3
    )
    expected = [
        (ts, None if ts < 0 else min(ts // 10 * 2 + 1, 99)) for ts in range(-5, 505, 5)
    ]
    assert_rows(joined_df.select("at", "version.number"), expected)


@pytest.mark.parametrize(
    ("job", "columns", "n_shuffles"),
    [
        (vectors.vec_scale, {"operand_id", "left_vec", "factor"}, 0),
        (vectors.vec_dot, {"operand_id", "left_vec", "right_vec"}, 0),
        (vectors.vec_normalize, {"operand_id", "left_vec"}, 0),
        (loading.to_examples, {"point_id", "x1", "x2", "y"}, 0),
        (blocking.assign_blocks, {"record_id", "file_name"}, 0),
        (blocking.resample_rows, {"pair_id"}, 0),
        (blocking.block_counts, {"point_id", "x1", "x2", "y"}, 1),
        (gradients.row_gradients, {"pair_id", "features", "label"}, 0),
        (gradients.block_gradients, {"pair_id", "features", "label"}, 1),
    ],
)
def test_simple_job_prunes_columns_and_avoids_python_udfs(
    spark, sample_dir, capsys, job, columns, n_shuffles
):
    plan = get_query_plan(job(spark, sample_dir), capsys)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == n_shuffles
    assert not re.search("Python|Arrow|Join", plan)


def test_worst_residuals_applies_partial_top_k_before_shuffle(
    spark, sample_dir, capsys
):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(per_source.worst_residuals(spark, sample_dir), capsys),
    )


def test_task_retries_do_not_change_fits(spark, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost before finishing")

    examples = random_examples(spark, n_rows=400, width=2)[0].in_blocks(2)
    flaky = examples.with_rows(
        examples.rows.coalesce(2).mapInArrow(fail_first_attempt, examples.rows.schema)
    )
    optimizers = [
        BlockBatch(0.1, 1),
        MiniBatch(0.1, 1),
        Momentum(0.001, 1),
        Adagrad(0.1, 1),
    ]
    for retried, baseline in zip(
        Trainer(flaky).fit_all(optimizers),
        Trainer(examples).fit_all(optimizers),
        strict=True,
    ):
        assert retried.model.vector == pytest.approx(baseline.model.vector, rel=1e-10)


def test_averaged_fit_processes_each_row_once_per_epoch(spark, monkeypatch):
    n_trained = spark.sparkContext.accumulator(0)
    learn_runs = relay.learn_runs

    def learn_runs_spy(optimizer, runs, *args):
        n_trained.add(len(runs.values))
        return learn_runs(optimizer, runs, *args)

    monkeypatch.setattr(relay, "learn_runs", learn_runs_spy)
    fit_averaged(
        random_examples(spark, n_rows=400, width=2)[0].in_key_ranges(50),
        Normalized(epochs=2),
    )
    assert n_trained.value == 2 * 400
