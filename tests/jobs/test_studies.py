import numpy as np
import pytest

from slopewise import DivergedError, NoExamplesError, OutputFolder
from slopewise.jobs import studies
from tests import by_hand
from tests.awkward import START
from tests.helpers import add_file, assert_rows, assert_schema, read_rows, collect_rows


def align_histories(*histories):
    n_features = len(histories[0][0].w)
    return [
        (
            step + 1,
            j + 1,
            *(
                history[step].w[j] if step < len(history) else None
                for history in histories
            ),
        )
        for step in range(30)
        for j in range(n_features)
    ]


def schema(weight_col):
    return f"step int, coord int, w_batch double, w_sgd double, {weight_col} double, w_momentum double, w_normalized double"


@pytest.mark.parametrize(
    ("job", "table", "load", "draws_per_row"),
    [
        (studies.study_flat_table, "flat_points", by_hand.points, 30),
        (studies.study_typed_records, "raw_records", by_hand.records, 20),
    ],
)
def test_studies_with_mini_batches(
    spark, data, tmp_path, job, table, load, draws_per_row
):
    examples = load(data)
    result = job(spark, data, str(tmp_path))
    assert_schema(result, schema("w_minibatch"))
    histories = [
        by_hand.visits(examples, optimizer())
        for optimizer in (by_hand.sgd, by_hand.momentum, by_hand.normalized)
    ]
    assert_rows(
        result.drop("w_minibatch"),
        align_histories(by_hand.batch(examples, carry=True), *histories),
    )
    minibatch_weights = np.reshape(
        [row[4] for row in sorted(collect_rows(result))], (30, 2)
    )
    by_hand.assert_sampled_steps(
        examples,
        minibatch_weights,
        [draws_per_row * step.n_rows for step in histories[0]],
    )

    folder = OutputFolder(spark, str(tmp_path))
    assert folder.table("rejected").read().count() == len(read_rows(data, table)) - len(
        examples
    )
    assert folder.table("history").read().count() == 10 + 4 * 30
    models = {row.optimizer: row for row in folder.table("models").read().collect()}
    assert set(models) == {"batch", "sgd", "minibatch", "momentum", "normalized"}
    assert models["momentum"].weights == pytest.approx(histories[1][-1].w)
    assert models["momentum"].state == pytest.approx(histories[1][-1].memory)


def test_study_vector_pairs_warm_starts_sgd_from_batch_weights(spark, data):
    examples = by_hand.pairs(data)
    result = studies.study_vector_pairs(spark, data)
    batch = by_hand.batch(examples, carry=True)
    cold_start_optimizers = [
        by_hand.mean_step(),
        by_hand.momentum(),
        by_hand.normalized(0.001),
    ]
    sgd = by_hand.visits(examples, by_hand.sgd(), w=batch[-1].w)
    assert_schema(result, schema("w_block_batch"))
    assert_rows(
        result,
        align_histories(
            batch,
            sgd,
            *(by_hand.visits(examples, opt) for opt in cold_start_optimizers),
        ),
    )


def test_study_scaled_out_averages_each_step_over_key_ranges(
    spark, data, tmp_path, no_relay
):
    def average_over_ranges(rows, w, state):
        key_ranges = by_hand.group_examples(rows, lambda e: e.key // 1000).values()
        local_weights = [
            by_hand.normalized()(range_rows, w, state)[0] for range_rows in key_ranges
        ]
        return (
            np.average(
                local_weights, axis=0, weights=list(map(len, key_ranges))
            ).tolist(),
            state,
        )

    examples = by_hand.points(data)
    result = studies.study_scaled_out(spark, data, str(tmp_path))
    assert_schema(result, schema("w_minibatch"))
    histories = [
        by_hand.visits(examples, opt)
        for opt in (by_hand.sgd(), by_hand.momentum(), average_over_ranges)
    ]
    assert_rows(
        result.drop("w_minibatch"),
        align_histories(by_hand.batch(examples, carry=True), *histories),
    )
    minibatch_weights = np.reshape(
        [row[4] for row in sorted(collect_rows(result))], (30, 2)
    )
    by_hand.assert_sampled_steps(
        examples, minibatch_weights, [30 * step.n_rows for step in histories[0]]
    )
    folder = OutputFolder(spark, str(tmp_path))
    assert [folder.table(name).read().count() for name in ("history", "models")] == [
        10 + 4 * 30,
        5,
    ]


@pytest.mark.parametrize("job", [studies.study_typed_records, studies.study_scaled_out])
def test_raises_without_valid_rows(spark, unusable_dir, job):
    with pytest.raises(NoExamplesError):
        job(spark, unusable_dir)


def test_diverging_study_reports_step_and_saves_no_model(spark, tmp_path):
    rows = [
        {"point_id": 10 * i + 2, "loaded_at": START, "x1": 1e6, "x2": 1e6 + i, "y": 1.0}
        for i in range(99)
    ]
    with pytest.raises(DivergedError, match=r"step 3 \(epoch 1\) of sgd"):
        studies.study_flat_table(
            spark, add_file(tmp_path, "flat_points", rows), str(tmp_path / "out")
        )
    assert not OutputFolder(spark, str(tmp_path / "out")).table("models").exists()
