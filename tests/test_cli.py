import re
from pathlib import Path

import pytest

from slopewise import OutputFolder, load_model
from slopewise.cli import main
from slopewise.jobs import discover_jobs
from tests import by_hand
from tests.helpers import assert_rows, read_rows

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_job_accepts_options_and_writes_full_result(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "select_block",
                sample_dir,
                "--block-id",
                "7",
                "--result",
                str(tmp_path / "block"),
            ]
        )
        == 0
    )
    expected = [
        (row["point_id"],)
        for row in read_rows(sample_dir, "flat_points")
        if row["point_id"] % 10 == 7
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "block")).select("point_id"), expected
    )


@pytest.mark.parametrize(
    ("table", "columns", "load"),
    [
        ("flat_points", "--features x1 x2 --label y --key point_id", by_hand.points),
        (
            "labelled_pairs",
            "--features features --width 8 --label label --key pair_id",
            by_hand.pairs,
        ),
    ],
)
def test_train_fits_any_table_and_saves_model(
    spark, sample_dir, tmp_path, capsys, table, columns, load
):
    options = f"{columns} --optimizer momentum --rate 1e-7 --beta 0.5 --epochs 2 --blocks 3".split()
    assert (
        main(
            [
                "train",
                f"{sample_dir}/{table}.parquet",
                *options,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("|momentum") == 6
    expected = by_hand.visits(
        load(sample_dir), by_hand.momentum(1e-7, 0.5), epochs=2, n_blocks=3
    )[-1].w
    assert load_model(
        OutputFolder(spark, str(tmp_path)), "momentum"
    ).weights == pytest.approx(expected)


@pytest.mark.parametrize("schedule", ["", "--averaged --key-range 1000"])
def test_resumed_training_matches_uninterrupted_training(
    spark, sample_dir, tmp_path, schedule
):
    def train(output, options):
        args = f"--features x1 x2 --label y --key point_id --optimizer momentum {schedule} {options}".split()
        assert (
            main(
                [
                    "train",
                    f"{sample_dir}/flat_points.parquet",
                    *args,
                    "--output",
                    str(tmp_path / output),
                ]
            )
            == 0
        )
        return load_model(OutputFolder(spark, str(tmp_path / output)))

    train("begun", "--epochs 1")
    resumed = train("resumed", f"--epochs 1 --start {tmp_path / 'begun'}")
    full = train("unbroken", "--epochs 2")
    assert resumed.epochs == 2 and resumed.vector == pytest.approx(
        full.vector, rel=1e-9
    )
    if schedule:
        expected = by_hand.averaged(
            by_hand.points(sample_dir),
            by_hand.momentum(),
            lambda key: key // 1000,
            epochs=2,
        )
        assert full.weights == pytest.approx(expected[-1][2])


def test_failed_fit_logs_error_and_returns_nonzero_exit_code(
    spark, unusable_dir, caplog
):
    assert main(["fit_batch", unusable_dir]) == 1
    assert "no usable examples" in caplog.text


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--optimizer sgd --beta 0.5", "sgd does not take --beta"),
        ("--rate 0", "rate must be positive"),
        ("--width 2", "--width goes with one column"),
        ("--key absent", "no column 'absent'"),
        ("--key point_id --key-range 10", "--key-range goes with --averaged"),
        ("--start nowhere", "holds 0 models"),
        ("--conf verbose", "KEY=VALUE"),
    ],
)
def test_rejects_invalid_options(spark, sample_dir, capsys, options, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "train",
                f"{sample_dir}/flat_points.parquet",
                *f"--features x1 x2 --label y {options}".split(),
            ]
        )
    assert complaint in capsys.readouterr().err


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())
    assert discover_jobs().keys() <= set(re.findall(r"`(\w+)`", README))
