"""Jobs that persist their results to tables and resume from them when rerun with the same ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slopewise.frames import explode_by_coord, create_local_df
from slopewise.jobs.inputs import (
    PAIR_WIDTH,
    POINT_WEIGHT_EXPRS,
    SMALL_BLOCK_SPAN,
    pair_examples,
    point_examples,
)
from slopewise.model import HISTORY_SCHEMA
from slopewise.operators.configured_runs import run_configured
from slopewise.operators.resuming import resume_from_states, fit_daily, fit_restartable
from slopewise.operators.source_models import screen_states
from slopewise.operators.study import train
from slopewise.operators.training import Trainer
from slopewise.optimizers import Batch, BlockBatch, Momentum, Normalized, Sgd
from slopewise.sinks import OutputFolder, set_aside
from slopewise.sources import read_table
from slopewise.threads import run_concurrently


def training_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record three runs on the flat points in a history table, where a rerun overwrites its optimizer's rows.

    ``BlockBatch`` runs for five epochs and then for three, so only the shorter run is retained.
    """
    trainer = Trainer(point_examples(spark, data_dir).in_blocks())
    history_table = OutputFolder(spark, output).table("history", HISTORY_SCHEMA)
    for optimizer in (Batch(), BlockBatch(epochs=5), BlockBatch(epochs=3)):
        history_table.replace_where(
            col("optimizer") == optimizer.name, trainer.fit(optimizer).history
        )
    coords_df = explode_by_coord(history_table.read(), weight="weights")
    return coords_df.select("optimizer", "step", "coord", "epoch", "block_id", "weight")


def run_configured_fits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train each configuration in ``run_settings`` on the flat points; record its model or failure reason."""
    examples = point_examples(spark, data_dir).in_blocks()
    runs_df = run_configured(
        examples,
        read_table(spark, data_dir, "run_settings"),
        OutputFolder(spark, output),
    )
    return runs_df.selectExpr("run_id", "status", *POINT_WEIGHT_EXPRS, "mse")


def fit_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume from each valid state in ``start_states`` with one epoch of momentum SGD on the pairs.

    Returns weights and velocity after each block. The final states are written to the ``start_states`` table
    in the output folder, which has the same columns as the input so that training can resume from it.
    """
    folder = OutputFolder(spark, output)
    examples = pair_examples(spark, data_dir).in_blocks()
    states = screen_states(read_table(spark, data_dir, "start_states"), PAIR_WIDTH)
    history_df, _ = run_concurrently(
        spark,
        lambda: resume_from_states(
            examples,
            Momentum(epochs=1),
            states.table.where(states.is_usable),
            "state_id",
        ),
        lambda: set_aside(states, folder),
    )
    final_states_df = history_df.where(f"block_id = {examples.n_blocks - 1}").select(
        "state_id", "weights", "velocity"
    )
    folder.table("start_states").replace(final_states_df)
    coords_df = explode_by_coord(history_df, weight="weights", velocity="velocity")
    return coords_df.select("state_id", "block_id", "coord", "weight", "velocity")


def fit_restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 14
) -> DataFrame:
    """Stop momentum SGD on the pairs mid-epoch, then finish training using only the saved checkpoint."""
    folder = OutputFolder(spark, output)
    examples = pair_examples(spark, data_dir).in_blocks()
    fit_restartable(examples, Momentum(), folder, stop_after)
    history_df = fit_restartable(examples, Momentum(), folder)
    coords_df = explode_by_coord(history_df, weight="weights", velocity="state")
    return coords_df.select("step", "coord", "attempt", "weight", "velocity")


def fit_daily_increments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train one model incrementally with ten batch steps per daily load of flat points, without rereading a day."""
    daily_df = fit_daily(
        point_examples(spark, data_dir), Batch(), OutputFolder(spark, output)
    )
    return daily_df.selectExpr(
        "load_day", "n_rows", "mse_before", "mse_after", *POINT_WEIGHT_EXPRS
    )


def train_in_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train one model on the pairs in five stages: batch, SGD, momentum twice, and averaged normalised SGD.

    Each stage writes its tables to its own subfolder (``stage_1`` and so on) and depends only on the
    model saved by the previous stage. Returns the weights and any velocity after each epoch.
    """
    folder = OutputFolder(spark, output)
    examples = pair_examples(spark, data_dir)
    stages = [
        Batch(),
        Sgd(),
        Momentum(epochs=1),
        Momentum(epochs=2),
        Normalized(rate=0.001),
    ]
    rows, previous_path = [], None
    for stage, optimizer in enumerate(stages, start=1):
        averaged = isinstance(optimizer, Normalized)
        stage_path = f"{folder.path}/stage_{stage}"
        blocks = (
            examples.in_key_ranges(SMALL_BLOCK_SPAN)
            if averaged
            else examples.in_blocks()
        )
        fit, previous_path = (
            train(blocks, optimizer, stage_path, averaged, start=previous_path),
            stage_path,
        )
        epoch_end_steps = {step.epoch: step for step in fit.steps}.values()
        rows += [
            (stage, epoch, step.weights, step.state)
            for epoch, step in enumerate(epoch_end_steps, start=1)
        ]
    epochs_df = create_local_df(
        spark, rows, "stage int, epoch int, weights array<double>, state array<double>"
    )
    return explode_by_coord(epochs_df, weight="weights", velocity="state")
