import math
from pathlib import Path

import numpy as np
import pytest

from slopewise import (
    DivergedError,
    Model,
    Momentum,
    NoExamplesError,
    OutputFolder,
    files,
    load_model,
    train,
)
from slopewise.jobs import resuming
from slopewise.jobs.inputs import pair_examples
from slopewise.operators.resuming import fit_restartable
from slopewise.sinks import save_models
from tests import by_hand
from tests.awkward import START
from tests.by_hand import enumerate_coords
from tests.helpers import add_file, assert_rows, assert_table, read_rows


def list_stored_files(folder):
    return sorted(Path(folder).rglob("*"))


def test_training_history_keeps_only_latest_run_per_optimizer(spark, data):
    examples = by_hand.points(data)
    runs = {
        "batch": [step._replace(block=-1) for step in by_hand.batch(examples)],
        "block_batch": by_hand.visits(examples, by_hand.mean_step()),
    }
    expected = [
        (name, s.step, j, s.epoch, s.block, w)
        for name in runs
        for s in runs[name]
        for j, w in enumerate_coords(s.w)
    ]
    schema = (
        "optimizer string, step int, coord int, epoch int, block_id int, weight double"
    )
    assert_table(resuming.training_history(spark, data), schema, expected)


def expected_run(examples, run_config):
    name = (run_config["optimizer"] or "").strip(" ").encode().lower().decode()
    lr = run_config["learning_rate"]
    beta = run_config["beta"]
    epochs = run_config["epochs"]
    optimizers = {
        "batch": by_hand.mean_step(lr),
        "block_batch": by_hand.mean_step(lr),
        "sgd": by_hand.sgd(lr),
    }
    if beta is not None and 0 <= beta < 1:
        optimizers["momentum"] = by_hand.momentum(lr, beta)
    if (
        name not in optimizers
        or not by_hand.is_vector([lr], 1)
        or lr <= 0
        or epochs is None
        or epochs < 1
    ):
        return run_config["run_id"], "invalid", None, None, None
    w = by_hand.visits(
        examples, optimizers[name], epochs, n_blocks=1 if name == "batch" else 10
    )[-1].w
    if not all(abs(weight) <= 1e9 for weight in w):
        return run_config["run_id"], "diverged", None, None, None
    return run_config["run_id"], "ok", *w, by_hand.mse(examples, w)


def test_run_configured_fits_records_every_run_once(spark, data, tmp_path):
    expected = [
        expected_run(by_hand.points(data), run_config)
        for run_config in read_rows(data, "run_settings")
    ]
    assert {row[1] for row in expected} == {"ok", "invalid", "diverged"}
    schema = "run_id bigint, status string, w1 double, w2 double, mse double"
    assert_table(
        resuming.run_configured_fits(spark, data, str(tmp_path)), schema, expected
    )
    files_before = list_stored_files(tmp_path)
    assert_rows(resuming.run_configured_fits(spark, data, str(tmp_path)), expected)
    assert list_stored_files(tmp_path) == files_before


def reference_resume(data, epochs):
    for state in read_rows(data, "start_states"):
        if by_hand.is_vector(state["weights"], 8):
            velocity = (
                state["velocity"] if by_hand.is_vector(state["velocity"], 8) else None
            )
            history = by_hand.visits(
                by_hand.pairs(data),
                by_hand.momentum(),
                epochs,
                10,
                state["weights"],
                velocity,
            )
            yield from (
                (state["state_id"], s.block, *row)
                for s in history[-10:]
                for row in enumerate_coords(s.w, s.memory)
            )


def test_fit_resume(spark, data):
    schema = "state_id bigint, block_id int, coord int, weight double, velocity double"
    assert_table(
        resuming.fit_resume(spark, data), schema, reference_resume(data, epochs=1)
    )


def test_fit_resume_saves_resumable_states(spark, sample_dir, tmp_path):
    resuming.fit_resume(spark, sample_dir, str(tmp_path / "out"))
    folder = OutputFolder(spark, str(tmp_path / "out"))
    saved_states = [
        row.asDict() for row in folder.table("start_states").read().collect()
    ]
    assert len(saved_states) + folder.table("rejected").read().count() == len(
        read_rows(sample_dir, "start_states")
    )
    add_file(tmp_path, "labelled_pairs", read_rows(sample_dir, "labelled_pairs"))
    resumed_df = resuming.fit_resume(
        spark, add_file(tmp_path, "start_states", saved_states)
    )
    assert_rows(resumed_df, reference_resume(sample_dir, epochs=2))


def test_fit_resume_divergence_error_includes_state_id(spark, tmp_path):
    add_file(
        tmp_path,
        "labelled_pairs",
        [{"pair_id": 5, "features": [1e4] * 8, "label": 1.0}],
    )
    add_file(
        tmp_path,
        "start_states",
        [{"state_id": i, "weights": [w] * 8} for i, w in enumerate((1.0, 1e307))],
    )
    with pytest.raises(DivergedError, match="state_id 1 .* block 5"):
        resuming.fit_resume(spark, str(tmp_path))


def reference_restart(data):
    history = by_hand.visits(by_hand.pairs(data), by_hand.momentum())
    return [
        (s.step, j, 1 if s.step <= 14 else 2, *state)
        for s in history
        for j, *state in enumerate_coords(s.w, s.memory)
    ]


def test_restarted_fit_matches_uninterrupted_fit_and_is_idempotent(
    spark, data, tmp_path
):
    schema = "step int, coord int, attempt int, weight double, velocity double"
    assert_table(
        resuming.fit_restart_after_stop(spark, data, str(tmp_path)),
        schema,
        reference_restart(data),
    )
    files_before = list_stored_files(tmp_path)
    assert resuming.fit_restart_after_stop(spark, data, str(tmp_path)).count() == 240
    assert list_stored_files(tmp_path) == files_before


def test_restart_ignores_uncommitted_checkpoint(
    spark, sample_dir, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("lost before the commit")

    examples = pair_examples(spark, sample_dir).in_blocks()
    folder = OutputFolder(spark, str(tmp_path))
    fit_restartable(examples, Momentum(), folder, stop_after=14)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", fail_commit)
        fit_restartable(
            examples.where("pair_id % 3 = 0"), Momentum(), folder, stop_after=20
        )
    assert_rows(
        resuming.fit_restart_after_stop(spark, sample_dir, str(tmp_path)),
        reference_restart(sample_dir),
    )


def reference_daily_training(examples):
    w = [0.0, 0.0]
    for day, rows in by_hand.group_examples(
        examples, lambda e: e.row["loaded_at"].date()
    ).items():
        mse_before = by_hand.mse(rows, w)
        w = by_hand.batch(rows, w=w)[-1].w
        yield day, len(rows), mse_before, by_hand.mse(rows, w), *w


def test_fit_daily_increments(spark, data):
    schema = "load_day date, n_rows bigint, mse_before double, mse_after double, w1 double, w2 double"
    assert_table(
        resuming.fit_daily_increments(spark, data),
        schema,
        reference_daily_training(by_hand.points(data)),
    )


def test_incremental_run_appends_only_days_after_last_saved_day(
    spark, awkward_dir, tmp_path
):
    rows = read_rows(awkward_dir, "flat_points")
    output = str(tmp_path / "out")
    initial_rows = [row for row in rows if row["loaded_at"].day <= 4]
    assert (
        resuming.fit_daily_increments(
            spark, add_file(tmp_path, "flat_points", initial_rows), output
        ).count()
        == 2
    )
    # This duplicates the rows of already processed days, so reprocessing them would change the result.
    data = add_file(tmp_path, "flat_points", rows)
    for _ in range(2):
        assert_rows(
            resuming.fit_daily_increments(spark, data, output),
            reference_daily_training(by_hand.as_points(rows)),
        )


def test_logs_late_arriving_examples(spark, tmp_path, caplog):
    rows = [
        {"point_id": key, "loaded_at": START, "x1": 1.0, "x2": 2.0, "y": 3.0}
        for key in range(300)
    ]
    for batch in (rows[:200], rows[200:]):
        daily_df = resuming.fit_daily_increments(
            spark, add_file(tmp_path, "flat_points", batch), str(tmp_path / "out")
        )
    assert daily_df.first().n_rows == 200
    assert "100 examples of 2025-03-03 came after its model was saved" in caplog.text


def test_train_in_stages(spark, data, tmp_path, no_relay):
    examples = by_hand.pairs(data)
    no_velocity = [None] * 8
    batch = by_hand.batch(examples)
    sgd = by_hand.visits(examples, by_hand.sgd(), w=batch[-1].w)[9::10]
    momentum = [
        (s.w, s.memory)
        for s in by_hand.visits(examples, by_hand.momentum(), w=sgd[-1].w)[9::10]
    ]
    result = resuming.train_in_stages(spark, data, str(tmp_path))
    # Normalized updates amplify rounding errors, so start the last stage's reference from the exact saved weights.
    w, averaged = load_model(OutputFolder(spark, str(tmp_path / "stage_4"))).weights, []
    key_ranges = by_hand.group_examples(examples, lambda e: e.key // 1000).values()
    for _ in range(3):
        local_weights = [
            by_hand.normalized(0.001)(rows, w, None)[0] for rows in key_ranges
        ]
        w = np.average(
            local_weights, axis=0, weights=list(map(len, key_ranges))
        ).tolist()
        averaged.append((w, no_velocity))
    stages = [
        [(s.w, no_velocity) for s in batch],
        [(s.w, no_velocity) for s in sgd],
        momentum[:1],
        momentum[1:],
        averaged,
    ]
    expected = [
        (stage, epoch, *coord)
        for stage, epochs in enumerate(stages, start=1)
        for epoch, state in enumerate(epochs, start=1)
        for coord in enumerate_coords(*state)
    ]
    assert_table(
        result,
        "stage int, epoch int, coord int, weight double, velocity double",
        expected,
    )


@pytest.mark.parametrize("weights", [None, [1.0] * 7, [None] * 8, [math.inf] * 8])
def test_rejects_invalid_saved_model(spark, sample_dir, tmp_path, weights):
    save_models(OutputFolder(spark, str(tmp_path)), [(Model(weights, None, "sgd"), {})])
    with pytest.raises(ValueError, match="8 finite weights"):
        train(pair_examples(spark, sample_dir), Momentum(), start=str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        resuming.train_in_stages,
        resuming.training_history,
        resuming.run_configured_fits,
        resuming.fit_resume,
        resuming.fit_restart_after_stop,
        resuming.fit_daily_increments,
    ],
)
def test_raises_without_valid_rows(spark, unusable_dir, job):
    with pytest.raises(NoExamplesError):
        job(spark, unusable_dir)
