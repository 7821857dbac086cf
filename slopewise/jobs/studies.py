"""End-to-end studies that run five optimizers on one input format and compare their weights after every step.

Each study writes the ``rejected``, ``history`` and ``models`` tables to its output folder, and fails on
empty input or at the first step with non-finite weights. Exact normalised SGD processes rows
sequentially, so use ``study_scaled_out`` for large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs.inputs import (
    SMALL_BLOCK_SPAN,
    pair_examples,
    point_examples,
    read_record_examples,
)
from slopewise.operators.study import run_study
from slopewise.optimizers import Batch, BlockBatch, MiniBatch, Momentum, Normalized, Sgd


def study_flat_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare batch, stochastic, mini-batch, momentum and normalised gradient descent on the flat points."""
    optimizers = [
        Batch(carry=True),
        Sgd(),
        MiniBatch(draws_per_row=30),
        Momentum(),
        Normalized(),
    ]
    return run_study(point_examples(spark, data_dir).in_blocks(), optimizers, output)


def study_vector_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare five optimizers on the labelled pairs, warm-starting SGD from the batch result."""
    batch, sgd = Batch(carry=True), Sgd()
    optimizers = [batch, sgd, BlockBatch(), Momentum(), Normalized(rate=0.001)]
    return run_study(
        pair_examples(spark, data_dir).in_blocks(),
        optimizers,
        output,
        warm_starts={sgd: batch},
    )


def study_typed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw lines against the schema (x1, x2, y), quarantine invalid ones, and compare five optimizers."""
    optimizers = [
        Batch(carry=True),
        Sgd(),
        MiniBatch(draws_per_row=20),
        Momentum(),
        Normalized(),
    ]
    return run_study(
        read_record_examples(spark, data_dir).in_blocks(), optimizers, output
    )


def study_scaled_out(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare five optimizers on the flat points using all executors, averaging normalised SGD over key ranges."""
    optimizers = [
        Batch(carry=True),
        Sgd(),
        MiniBatch(draws_per_row=30),
        Momentum(),
        Normalized(),
    ]
    examples = point_examples(spark, data_dir).in_blocks()
    return run_study(
        examples, optimizers, output, range_spans={Normalized(): SMALL_BLOCK_SPAN}
    )
