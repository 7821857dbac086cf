"""Weighted source mixing using Pareto order sampling (Rosén, 1997), implemented entirely in Spark SQL.

If a source's target is 1.4 times its word count, every document is included once and the remainder
is sampled. Documents are ranked by the odds of a random draw divided by the odds of their inclusion
probability, and a fixed quota is taken from the top. Sampling is stratified by narrow document size
classes, so fixing the document count also keeps the word count close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from slopewise.llm.corpus import let, deduplicate_by_id, split_words
from slopewise.llm.steps import materialize
from slopewise.plans.joins import lookup_join

SIZE_CLASSES_PER_DOUBLING = 8

MERIT_STEPS = 1000
"""Number of quantization steps for merit scores. Integer sums are order-independent, so reruns are deterministic."""


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    merit: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated across sources by ``weights``, a
    DataFrame of ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source's
    word count, and the excess is redistributed to the other sources. ``merit`` is a quality score
    expression from 0 to 1 that defaults to the fraction of distinct words. Within a source, documents
    with a higher score are more likely to get an extra copy.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the selected word
    count ``taken``, ``source``, ``copies`` and the extra-copy probability ``chance``.

    A null source is treated as its own source. Sources without a positive weight and texts that are
    null or have no words get zero copies. If a source has multiple weights, the largest is used. Null
    merit is treated as 0, and ties are broken by the smaller ID. Long texts are not truncated.
    Documents are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input
    produces empty output.
    """
    if budget < 0 or max_copies < 1 or max_copies % 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be a whole number from 1"
        )
    doc_sizes = materialize(
        _compute_document_sizes(deduplicate_by_id(documents), merit)
    )
    class_stats = materialize(
        doc_sizes.groupBy("origin", "size_class").agg(
            expr("count(*) AS n_docs"),
            expr("sum(size) AS n_words"),
            expr("sum(merit) AS doc_merit"),
            expr("sum(merit * size) AS word_merit"),
        )
    )
    quotas = materialize(
        _with_quotas(_with_targets(class_stats, weights, budget, max_copies))
    )
    docs_with_quotas = lookup_join(
        doc_sizes,
        quotas,
        ["origin", "size_class"],
        "inner",
        quotas.count(),
        entry_size=32,
    )
    copies_sql = "if(size > 0, whole_copies + int(place <= quota), 0)"
    return _with_pareto_rank(docs_with_quotas, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * {copies_sql} AS taken",
        "origin.source",
        f"{copies_sql} AS copies",
        "chance",
    )


def mix(documents: DataFrame, weights: DataFrame, **plan_options) -> DataFrame:
    """Replicate each document row, with all its columns, by the number of copies that ``plan_mix`` assigns it."""
    unique_docs = deduplicate_by_id(documents)
    plan = materialize(
        plan_mix(unique_docs, weights, **plan_options)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    selected_docs = unique_docs.select("doc_id", struct("*").alias("row")).join(
        plan, "doc_id"
    )
    return selected_docs.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    sources = documents.select("source").distinct()
    order = asc_nulls_last("source")
    partitioned = materialize(
        sources.orderBy(order).withColumn("part", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    idx = (
        lit(offsets)[col("part")]
        + row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    return partitioned.select(
        "source",
        lit([float(weight) for weight in pattern])[idx % len(pattern)].alias("weight"),
    )


def _compute_document_sizes(documents: DataFrame, merit: Column | None) -> DataFrame:
    """Compute each document's word count, quantized merit and size class, dropping the text.

    ``origin`` wraps the source in a struct to make it a null-safe join key.
    """

    def compute_metrics(words: Column) -> Column:
        score = (
            try_divide(size(array_distinct(words)), size(words))
            if merit is None
            else merit
        )
        quantized = floor(
            MERIT_STEPS * least(greatest(nanvl(score, lit(0.0)), lit(0.0)), lit(1.0))
        )
        return struct(size(words).cast("long").alias("size"), quantized.alias("merit"))

    join_key = struct(col("source").cast("string").alias("source")).alias("origin")
    metrics = documents.select(
        "doc_id",
        join_key,
        inline(array(let(split_words(col("text")), compute_metrics))),
    )
    return metrics.selectExpr(
        "*", f"int({SIZE_CLASSES_PER_DOUBLING} * log2(size + 1)) AS size_class"
    )


def _with_targets(
    class_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its ``target`` and size ``classes`` (at most a few hundred, largest first)."""
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    max_weights = valid_weights.groupBy(
        expr("struct(string(source) AS source) AS origin")
    ).agg(expr("max(weight) AS weight"))
    totals = class_stats.groupBy("origin").agg(
        expr("sum(n_words) AS source_size"),
        expr("nvl(try_divide(sum(word_merit), sum(n_words)), 0) AS mean_merit"),
        sort_array(
            collect_list(struct(*class_stats.drop("origin").columns)), asc=False
        ).alias("classes"),
    )
    sources = materialize(totals.join(max_weights, "origin", "left"))
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_copies
    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * level)
            )
        level = next_level


def _with_quotas(sources: DataFrame) -> DataFrame:
    """Return one row per source and size class with ``quota``, the number of documents that get an extra copy.

    The inclusion probability is ``fraction + tilt * (merit - mean_merit)``. It lies between 0 and 1,
    and the expected sampled word count equals the remainder of the target after whole copies. Each
    class gets the document count that best matches its share of those words, and the rounding error
    carries over to the next smaller class.
    """
    rates = sources.selectExpr(
        "*",
        "nvl(try_divide(target, source_size), 0) AS rate",
        "int(rate) AS whole_copies",
        "rate - int(rate) AS fraction",
        f"fraction * (1 - fraction) / {MERIT_STEPS} AS tilt",
    )

    def expected_count(total: Column, merit_sum: Column) -> Column:
        return col("fraction") * total + col("tilt") * (
            merit_sum - col("mean_merit") * total
        )

    def allocate_quota(acc: Column, stats: Column) -> Column:
        expected_words = expected_count(stats["n_words"], stats["word_merit"])
        words_per_doc = try_divide(
            expected_words, expected_count(stats["n_docs"], stats["doc_merit"])
        )
        target_words = acc["owed"] + expected_words
        quota = least(
            greatest(floor(try_divide(target_words, words_per_doc) + 0.5), lit(0)),
            stats["n_docs"],
        )
        carry = target_words - coalesce(quota * words_per_doc, lit(0.0))
        return struct(
            carry.alias("owed"), array_append(acc["quotas"], quota).alias("quotas")
        )

    initial_acc = expr("struct(0D AS owed, cast(array() AS array<bigint>) AS quotas)")
    allocated = rates.withColumn(
        "quota", aggregate("classes", initial_acc, allocate_quota)["quotas"]
    )
    source_cols = [
        "origin",
        "source_size",
        "target",
        "whole_copies",
        "fraction",
        "tilt",
        "mean_merit",
    ]
    exploded = allocated.select(*source_cols, inline(arrays_zip("classes", "quota")))
    return exploded.select(
        *source_cols, "classes.size_class", "classes.n_docs", "quota"
    )


def _with_pareto_rank(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's inclusion probability (``chance``) and 1-based Pareto rank within its class (``place``).

    To avoid sorting a whole class in one task, a class of ``n`` documents is split into about ``sqrt(n)``
    Pareto key ranges. Each range is ranked separately and offset by the row count of the preceding ranges.
    """
    keyed = documents.selectExpr(
        "*",
        f"(shiftrightunsigned(xxhash64(doc_id, {seed}L), 12) + 0.5D) / {2**52} AS draw",
        "fraction + tilt * (merit - mean_merit) AS chance",
        "try_divide(draw * (1 - chance), (1 - draw) * chance) AS pareto_key",
        # This equals the uniform draw at the mean inclusion probability, so the ranges are roughly balanced.
        "nvl(1 - 1 / (1 + pareto_key * (fraction / (1 - fraction))), draw) AS evened",
        "int(sqrt(n_docs) * evened) AS key_range",
    )
    range_cols = ["origin", "size_class", "key_range"]
    running_count = F.sum("count").over(
        Window.partitionBy("origin", "size_class").orderBy("key_range")
    )
    offsets = (
        keyed.groupBy(*range_cols)
        .count()
        .select(*range_cols, (running_count - col("count")).alias("n_before"))
    )
    local_rank = row_number().over(
        Window.partitionBy(*range_cols).orderBy("pareto_key", "doc_id")
    )
    return keyed.join(offsets, range_cols).withColumn(
        "place", col("n_before") + local_rank
    )
