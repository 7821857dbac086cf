"""Progressive validation: evaluate an online model on each example just before training on it."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import array, lit

from slopewise.errors import NoExamplesError, require_finite
from slopewise.model import WHOLE_TABLE_BLOCK_ID
from slopewise.optimizers import LinearOptimizer
from slopewise.plans import affine
from slopewise.plans.pieces import PartitionedExamples
from slopewise.plans.summaries import UpdateMap, squared_error
from slopewise.sources.examples import Examples


class Period(NamedTuple):
    """Results for one period of a pass: the MSE of its pre-update predictions and its final weights."""

    period: Hashable
    n_rows: int
    mse: float
    weights: np.ndarray


def progressive_loss(
    examples: Examples, optimizer: LinearOptimizer, period_col: str | None = None
) -> list[Period]:
    """Run one pass in key order from a zero state and report the loss per period, or overall.

    ``period_col`` is a column of bounded cardinality, such as a date, processed in ascending order.
    Each task returns its errors as a function of its input state, so one parallel pass is enough.
    """
    update_map = UpdateMap.for_rule(optimizer, examples.width, scored=True)
    partitioned = (
        PartitionedExamples.by_group(examples, [period_col])
        if period_col
        else PartitionedExamples.by_key(examples)
    )
    return _compute_periods(
        update_map, partitioned.collect({"update": update_map}), period_col
    )


def progressive_loss_by_key_and_block(
    examples: Examples, optimizer: LinearOptimizer
) -> list[Period]:
    """Evaluate full passes in key order and block order. They share one sort, as each block is also in key order."""
    update_map = UpdateMap.for_rule(optimizer, examples.width, scored=True)
    tagged_examples = examples.with_column(
        "_group", array(lit(WHOLE_TABLE_BLOCK_ID), "block_id")
    )
    records = PartitionedExamples.by_key(
        tagged_examples, ["_group"], 1 + len(examples.blocks)
    ).collect({"update": update_map})
    if not records:
        raise NoExamplesError()
    key_order_record, *block_records = records
    block_order_record = key_order_record | {
        "update": reduce(
            update_map.combine, (block["update"] for block in block_records)
        )
    }
    return _compute_periods(update_map, [key_order_record]) + _compute_periods(
        update_map, [block_order_record]
    )


def _compute_periods(
    update_map: UpdateMap, records: Iterable[Mapping], period_col: str | None = None
) -> list[Period]:
    """Apply the summary records in order, starting from a zero state, and return a ``Period`` for each."""
    state, periods = np.zeros(update_map.size), []
    for record in records:
        step_map, loss_factor = update_map.split(record["update"])
        mse = float(squared_error(loss_factor, state)) / record["n_rows"]
        state = affine.apply(step_map, state)
        periods.append(
            Period(
                record.get(period_col), record["n_rows"], mse, state[: update_map.width]
            )
        )
        require_finite(
            periods[-1].weights,
            f"{period_col} {record[period_col]}" if period_col else "one pass",
        )
    if not periods:
        raise NoExamplesError()
    return periods
