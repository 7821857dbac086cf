"""Check that a Python worker holds only a few megabytes of examples at a time, regardless of partition size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from slopewise import Momentum, Normalized, fit_averaged, from_columns, from_pairs
from slopewise.frames import create_local_df
from slopewise.plans import affine, packing, relay
from slopewise.plans.batches import BATCH_LIMIT_CONF, small_batches
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.runs import to_vectors
from slopewise.plans.summaries import Reduction, UpdateMap

MB = 1 << 20


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_unpack_is_zero_copy(kind):
    values = np.arange(30.0).reshape(10, 3)
    packed = pa.array([run.tobytes() for run in np.split(values, [1, 3, 7])], kind)
    runs = packing.unpack(packed[1:3], width=2)
    assert [run.tolist() for run in runs] == [
        values[1:3].tolist(),
        values[3:7].tolist(),
    ]
    assert np.shares_memory(runs.values, np.frombuffer(packed.buffers()[2]))


def test_task_trains_blocks_in_bounded_batches(spark, monkeypatch):
    original_learn_runs = relay.learn_runs

    def learn_runs_with_size_limit(rule, runs, *args):
        if runs.values.nbytes > 5 * MB:
            raise MemoryError(f"{runs.values.nbytes} bytes at once")
        return original_learn_runs(rule, runs, *args)

    monkeypatch.setattr(relay, "learn_runs", learn_runs_with_size_limit)
    monkeypatch.setattr(relay, "sort_tasks", lambda examples: 1)
    df = spark.range(500_000).selectExpr(
        "id", "sin(id) AS a", "cos(id) AS b", "1D AS y"
    )
    examples = from_columns(df, ["a", "b"], "y", key="id").in_key_ranges(1000)
    assert fit_averaged(examples, Normalized(epochs=1)).n_rows == 500_000


def test_batch_limit_is_unset_after_last_context_exits_and_respects_existing_conf(
    spark,
):
    with small_batches(spark):
        with pytest.raises(KeyError), small_batches(spark):
            raise KeyError
        assert spark.conf.get(BATCH_LIMIT_CONF, None) == str(4 * MB)
    assert spark.conf.get(BATCH_LIMIT_CONF, None) is None
    spark.conf.set(BATCH_LIMIT_CONF, "1000")
    try:
        with small_batches(spark):
            assert spark.conf.get(BATCH_LIMIT_CONF) == "1000"
        assert spark.conf.get(BATCH_LIMIT_CONF) == "1000"
    finally:
        spark.conf.unset(BATCH_LIMIT_CONF)


def test_wide_vectors_are_summarized_in_bounded_batches(spark):
    df = spark.range(6000, numPartitions=1).selectExpr(
        "array_repeat(sin(id), 512) AS features", "1D AS label"
    )
    partitioned_examples = PartitionedExamples(
        from_pairs(df, 512).rows, 512, n_pieces=1, by=()
    )
    summaries = {"n_bytes": Reduction((1,), lambda rows: rows.nbytes, np.maximum)}
    for result in (
        partitioned_examples.collect_whole(summaries),
        partitioned_examples.summarize(summaries).first(),
    ):
        assert result["n_rows"] == 6000 and result["n_bytes"][0] < 8 * MB


def test_large_packed_row_is_summarized_in_ordered_chunks(spark):
    segments = np.split(np.random.default_rng(0).normal(size=(40_000, 9)), [5, 39_000])
    packed_df = create_local_df(
        spark, [(segment.tobytes(),) for segment in segments], "examples binary"
    ).coalesce(1)
    rule = Momentum()
    summaries = Reduction(
        (1,), lambda rows: rows.nbytes, np.maximum
    ), UpdateMap.for_rule(rule, 8)
    results = packed_df.select(
        *(packing.summarize_packed(summary, 8) for summary in summaries)
    ).collect()
    for segment, ((n_bytes,), affine_map) in zip(segments, results, strict=True):
        state = [1.0] * 16
        rule.learn(segment, state)
        assert n_bytes <= MB
        assert affine.apply(
            np.reshape(affine_map, (16, 17)), np.ones(16)
        ) == pytest.approx(state, rel=1e-9)


def test_pack_holds_single_copy_of_segment_in_memory(spark, monkeypatch):
    def generate_batches():
        for start in range(0, len(values), 10_000):
            rows = values[start : start + 10_000]
            yield pa.record_batch(
                {
                    "leg": [7] * len(rows),
                    "features": to_vectors(rows[:, :-1]),
                    "label": rows[:, -1],
                }
            )

    values = np.random.default_rng(0).normal(size=(400_000, 9))
    df = create_local_df(spark, [], "leg bigint, features array<double>, label double")
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, func, schema: func)
    pack_partition = packing.pack(df, ["leg"])
    tracemalloc.start()
    try:
        (packed_batch,) = pack_partition(generate_batches())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * values.nbytes
    assert packed_batch.to_pylist() == [
        {"leg": 7, "n_rows": len(values), "examples": values.tobytes()}
    ]
