"""Deterministic sampling with replacement. By default, rows get a draw count instead of being duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slopewise.functions import keyed_uniform, poisson
from slopewise.operators.blocks import assign_blocks
from slopewise.sources.examples import DEFAULT_BLOCKS, column_names


def resample_rows(
    table: DataFrame,
    key: str | Sequence[str],
    draws_per_row: float,
    seed: int = 42,
    expand: bool = False,
) -> DataFrame:
    """Add ``draws``, a Poisson count with mean ``draws_per_row`` that depends only on the key and seed.

    If ``expand`` is set, explode each row into one row per draw instead.
    """
    sampled_df = (
        table.withColumn("_uniform", keyed_uniform(seed, *column_names(key)))
        .withColumn("draws", poisson("_uniform", draws_per_row))
        .drop("_uniform")
    )
    if not expand:
        return sampled_df
    return sampled_df.selectExpr("*", "explode(array_repeat(0, draws)) AS _draw").drop(
        "draws", "_draw"
    )


def resample_blocks(
    table: DataFrame,
    key: str | Sequence[str],
    draws_per_block: float,
    seed: int = 42,
    n_blocks: int = DEFAULT_BLOCKS,
    expand: bool = False,
) -> DataFrame:
    """Like ``resample_rows``, but add ``block_id`` and sample whole blocks."""
    return resample_rows(
        assign_blocks(table, key, n_blocks), "block_id", draws_per_block, seed, expand
    )
