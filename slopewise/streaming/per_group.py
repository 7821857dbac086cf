"""Online training of one model per group on a time-ordered stream.

Spark's per-key state would send all of a hot key's rows in a micro-batch to one task. Instead, each
micro-batch uses the same range-partitioned pass as a static table, and the models are stored in a table.

Rows with the same timestamp are processed in key order, but may be split across micro-batches. Rows
at the latest timestamp therefore stay *open*: they are included in the published model, but the
next micro-batch resumes from the *settled* state that precedes them and reprocesses them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when

from slopewise.functions import all_finite
from slopewise.operators.groups import apply_update_map
from slopewise.optimizers import LinearOptimizer
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import UpdateMap
from slopewise.sinks import KeyedTable, OutputFolder
from slopewise.sources import Examples
from slopewise.streaming.feed import Feed
from slopewise.threads import run_concurrently

log = logging.getLogger(__name__)


def keep_group_models(
    examples: Examples,
    by: str,
    optimizer: LinearOptimizer,
    folder: OutputFolder,
    time_col: str = "loaded_at",
) -> Feed:
    """Train each group in one pass, ordered by ``time_col`` and key, and upsert changed models into ``models``.

    Rows are deduplicated. The result has each group's ``n_rows``, ``last_at``, ``weights`` and ``online_mse``,
    the mean squared error measured before each update. The last two are null if the model diverged.
    """
    examples = examples.ordered_by(time_col)
    stream = examples.rows.where(col(by).isNotNull()).select(
        by, *examples.key, "features", "label"
    )
    update = UpdateMap.for_rule(optimizer, examples.width, scored=True)
    open_rows = folder.table("open_rows", stream.schema)
    models = KeyedTable(
        folder,
        "models",
        f"`{by}` {stream.schema[by].dataType.simpleString()}, last_at timestamp, "
        "n_settled bigint, settled array<double>, n_rows bigint, state array<double>",
        key=by,
    )

    def update_models(batch_df: DataFrame, batch_id: int) -> None:
        open_df = open_rows.read(before=batch_id)
        pending = examples.of_batch(batch_df.unionByName(open_df))
        max_ts = _latest_instant(batch_df, open_df, time_col)
        is_open = col(time_col) == timestamp_micros(lit(max_ts).cast("bigint"))
        df = pending.rows.distinct()
        grouped = PartitionedExamples.by_group(
            pending.with_rows(df.withColumn("is_open", is_open)), [by, "is_open"]
        )
        updates = grouped.summarize({"update": update}, last=[time_col])
        stored_models = models.rows_for(
            pending.rows.select(by).distinct(), before=batch_id
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: open_rows.replace(df.where(is_open), batch_id),
            lambda: models.upsert(
                _build_updated_models(updates, stored_models, by, time_col, update),
                batch_id,
            ),
        )

    def read_models() -> DataFrame:
        return (
            models.read()
            .withColumn("state", when(all_finite("state"), col("state")))
            .selectExpr(
                f"`{by}`",
                "n_rows",
                "last_at",
                f"slice(state, 1, {examples.width}) AS weights",
                f"get(state, {update.size}) / n_rows AS online_mse",
            )
        )

    return Feed(stream, folder, update_models, read_models)


def _latest_instant(
    batch_df: DataFrame, open_df: DataFrame, time_col: str
) -> int | None:
    """Return the latest timestamp so far, in microseconds. Warn if the batch has rows older than the open rows."""
    ts_expr = f"unix_micros(`{time_col}`) AS instant"
    df = batch_df.selectExpr(ts_expr, "true AS is_new").union(
        open_df.selectExpr(ts_expr, "false")
    )
    min_ts, open_ts, max_ts = df.selectExpr(
        "min(instant)", "max(if(is_new, NULL, instant))", "max(instant)"
    ).first()
    if open_ts is not None and min_ts < open_ts:
        log.warning(
            "rows came out of the order of %s: they are learned late, and repeats may count again",
            time_col,
        )
    return max_ts


def _build_updated_models(
    updates: DataFrame, models: DataFrame, by: str, time_col: str, update: UpdateMap
) -> DataFrame:
    """Build updated model rows for a batch's groups. Each state ends with the cumulative sum of squared errors."""
    group_updates = updates.groupBy(by).agg(
        F.max(time_col).alias("last_at"),
        expr("sum(if(is_open, 0, n_rows)) AS n_closed"),
        expr("sum(if(is_open, n_rows, 0)) AS n_open"),
        expr("any_value(update) FILTER (WHERE NOT is_open) AS closed_update"),
        expr("any_value(update) FILTER (WHERE is_open) AS open_update"),
    )
    settled_df = group_updates.join(
        models.select(by, "n_settled", "settled"), by, "left"
    ).withColumns(
        {
            "n_settled": expr("coalesce(n_settled, 0) + n_closed"),
            "settled": apply_update_map(update, col("closed_update"), col("settled")),
        }
    )
    state = apply_update_map(update, col("open_update"), col("settled")).alias("state")
    return settled_df.select(
        by,
        "last_at",
        "n_settled",
        "settled",
        expr("n_settled + n_open AS n_rows"),
        state,
    )
