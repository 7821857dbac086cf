"""Jobs that fit one model with one optimizer.

Unless noted otherwise, a job starts from zero weights with a learning rate of 1e-6, and runs ten epochs
of batch gradient descent or three epochs over ten blocks. Each job reports its rejected row count; given
an ``output`` folder, it writes the rejected rows, training history and model there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from slopewise.frames import explode_by_coord, cached
from slopewise.jobs.inputs import (
    PAIR_WIDTH,
    POINT_WEIGHT_EXPRS,
    SMALL_BLOCK_SPAN,
    pair_examples,
    point_examples,
    read_revenue_examples,
    wide_examples,
)
from slopewise.model import Fit
from slopewise.operators.sparse import fit_categories
from slopewise.operators.study import train
from slopewise.operators.training import fit_own_blocks
from slopewise.optimizers import (
    Adagrad,
    Batch,
    BlockBatch,
    MiniBatch,
    Momentum,
    Normalized,
    Sgd,
)
from slopewise.plans.joins import lookup_join
from slopewise.sinks import OutputFolder, set_aside
from slopewise.sources import from_keyed_rdd, read_table

STEP_COLUMNS = ("epoch", "block_id", "n_rows")
POINT_VELOCITY_EXPRS = ("get(state, 0) AS v1", "get(state, 1) AS v2")
REVENUE_WEIGHT_EXPRS = tuple(f"get(weights, {j}) AS w{j}" for j in range(3))


def fit_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit discounted revenue from price and discount by batch gradient descent; return the weights after each epoch."""
    fit = train(read_revenue_examples(spark, data_dir), Batch(rate=0.5), output)
    return fit.history.selectExpr("epoch", *REVENUE_WEIGHT_EXPRS)


def fit_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the labelled pairs by full-batch gradient descent; return the weights after each epoch."""
    fit = train(pair_examples(spark, data_dir), Batch(), output)
    return _explode_weights(fit).select("epoch", "coord", "n_rows", "weight")


def fit_sgd(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit the labelled pairs with per-row SGD; return the weights after each block."""
    fit = train(pair_examples(spark, data_dir).in_blocks(), Sgd(), output)
    return _explode_weights(fit).select("step", "coord", *STEP_COLUMNS, "weight")


def fit_minibatch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the labelled pairs with one step per block, resampling each row about 30 times per step."""
    fit = train(pair_examples(spark, data_dir).in_blocks(), MiniBatch(), output)
    return _explode_weights(fit).select(
        "step", "coord", *STEP_COLUMNS, "n_draws", "weight"
    )


def fit_minibatch_subsample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the flat points with one step per block, resampling about 30% of the block's rows per step."""
    fit = train(
        point_examples(spark, data_dir).in_blocks(),
        MiniBatch(draws_per_row=0.3),
        output,
    )
    return fit.history.selectExpr("step", *STEP_COLUMNS, "n_draws", *POINT_WEIGHT_EXPRS)


def fit_block_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the flat points with one step per block, using the mean gradient of all rows in the block."""
    fit = train(point_examples(spark, data_dir).in_blocks(), BlockBatch(), output)
    return fit.history.selectExpr("step", *STEP_COLUMNS, *POINT_WEIGHT_EXPRS)


def fit_momentum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the flat points with per-row SGD and momentum 0.9; return weights and velocity after each block."""
    fit = train(point_examples(spark, data_dir).in_blocks(), Momentum(), output)
    return fit.history.selectExpr(
        "step", *STEP_COLUMNS, *POINT_WEIGHT_EXPRS, *POINT_VELOCITY_EXPRS
    )


def fit_normalized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the labelled pairs with per-row normalised SGD and a step length of about 0.0025.

    Updates are sequential, so runtime grows with the row count; ``fit_averaged_normalized`` scales out.
    """
    fit = train(pair_examples(spark, data_dir).in_blocks(), Normalized(), output)
    return _explode_weights(fit).select("step", "coord", *STEP_COLUMNS, "weight")


def fit_adagrad(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the labelled pairs with per-row Adagrad, where each feature's learning rate decays from 0.1.

    This takes about a dozen parallel passes regardless of input size; ``fit_averaged_adagrad`` needs one per epoch.
    """
    fit = train(pair_examples(spark, data_dir).in_blocks(), Adagrad(), output)
    coords_df = explode_by_coord(fit.history, weight="weights", accumulator="state")
    return coords_df.select("step", "coord", *STEP_COLUMNS, "weight", "accumulator")


def fit_sgd_unkeyed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit discounted revenue with per-row SGD, assigning line items to ten blocks in read order.

    This avoids a sort or shuffle, but the weights depend on the table's physical layout.
    """
    fit = train(
        read_revenue_examples(spark, data_dir).in_blocks(), Sgd(rate=0.01), output
    )
    return fit.history.selectExpr("step", *STEP_COLUMNS, *REVENUE_WEIGHT_EXPRS)


def fit_wide_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the 512-feature wide pairs by full-batch gradient descent; return the final weights."""
    fit = train(wide_examples(spark, data_dir), Batch(), output)
    return (
        _explode_weights(fit)
        .where(f"epoch = {fit.model.epochs}")
        .select("coord", "n_rows", "weight")
    )


def fit_wide_sgd(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the 512-feature wide pairs with per-row SGD; return the weights after each epoch."""
    fit = train(wide_examples(spark, data_dir).in_blocks(), Sgd(), output)
    return (
        _explode_weights(fit)
        .where(f"block_id = {fit.n_blocks - 1}")
        .select("epoch", "coord", "weight")
    )


def fit_averaged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run SGD on the ten blocks of pairs in parallel, averaging their weights each epoch."""
    fit = train(
        pair_examples(spark, data_dir).in_blocks(), Sgd(), output, averaged=True
    )
    return _explode_weights(fit).selectExpr(
        "epoch", "coord", _block_count_expr(fit), "weight"
    )


def fit_averaged_momentum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run momentum SGD on many small blocks of flat points, averaging weights and velocity each epoch."""
    examples = point_examples(spark, data_dir).in_key_ranges(SMALL_BLOCK_SPAN)
    fit = train(examples, Momentum(), output, averaged=True)
    return fit.history.selectExpr(
        "epoch", _block_count_expr(fit), *POINT_WEIGHT_EXPRS, *POINT_VELOCITY_EXPRS
    )


def fit_averaged_normalized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run normalised SGD on many small blocks of flat points, averaging their weights each epoch."""
    examples = point_examples(spark, data_dir).in_key_ranges(SMALL_BLOCK_SPAN)
    fit = train(examples, Normalized(), output, averaged=True)
    return fit.history.selectExpr("epoch", _block_count_expr(fit), *POINT_WEIGHT_EXPRS)


def fit_averaged_adagrad(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run Adagrad on many small blocks of pairs, averaging weights and accumulators each epoch."""
    examples = pair_examples(spark, data_dir).in_key_ranges(SMALL_BLOCK_SPAN)
    fit = train(examples, Adagrad(), output, averaged=True)
    coords_df = explode_by_coord(fit.history, weight="weights", accumulator="state")
    return coords_df.selectExpr(
        "epoch", "coord", _block_count_expr(fit), "weight", "accumulator"
    )


def fit_keyed_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a keyed RDD of labelled pairs with per-row SGD, one block per source; return the weights after each block.

    ``first_id`` and ``last_id`` are the minimum and maximum id in a block. Pairs without a source are quarantined.
    """
    folder = OutputFolder(spark, output)
    pairs_df = read_table(spark, data_dir, "labelled_pairs").select(
        "source_id", "pair_id", "features", "label"
    )
    keyed_rdd = pairs_df.rdd.map(lambda row: (row[:2], row[2:]))
    examples = from_keyed_rdd(spark, keyed_rdd, PAIR_WIDTH)
    bounds_df = examples.rows.groupBy("block_id").agg(
        expr("min(pair_id) AS first_id"), expr("max(pair_id) AS last_id")
    )
    with cached(examples.screening.table):
        set_aside(examples.screening, folder)
        folder.table("history").replace(
            fit_own_blocks(examples, Sgd()).join(bounds_df.hint("merge"), "block_id")
        )
    coords_df = explode_by_coord(folder.table("history").read(), weight="weights")
    return coords_df.select(
        "epoch", "block_id", "coord", "n_rows", "first_id", "last_id", "weight"
    )


def fit_sparse_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit discounted revenue with a bias and a weight per part, supplier and customer, using ten epochs of Adagrad.

    Returns the ``model`` table: one row per weight, with the count and final loss of its line items. If a line
    item has no part, supplier, order or customer, the corresponding weight is omitted for that item.
    """
    folder = OutputFolder(spark, output)
    examples = read_revenue_examples(spark, data_dir)
    orders_df = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    items_df = lookup_join(
        examples.from_files().rows_to_spread,
        orders_df,
        ["l_orderkey"],
        "left",
        orders_df.count(),
        2,
    )
    ids = {
        "bias": lit(0),
        "part": col("l_partkey"),
        "supplier": col("l_suppkey"),
        "customer": col("o_custkey"),
    }
    set_aside(examples.screening, folder)
    model_table = folder.table("model")
    model_table.replace(fit_categories(items_df, ids, col("label"), Adagrad(epochs=10)))
    return model_table.read()


def _explode_weights(fit: Fit) -> DataFrame:
    return explode_by_coord(fit.history, weight="weights")


def _block_count_expr(fit: Fit) -> str:
    return f"bigint({fit.n_blocks}) AS n_blocks"
