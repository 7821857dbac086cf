"""Exact top-k search by inner product, over a grid of M-tree shards and query blocks.

Vectors are hash-partitioned by id into shards, and queries into blocks, so grid cells do not grow with
the table size or the number of duplicate vectors. Each cell runs its query block against its shard's
tree. Each query's top results are then merged across shards, partly before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from slopewise.functions import all_finite
from slopewise.functions.expressions import as_column
from slopewise.llm.corpus import deduplicate_by_id
from slopewise.llm.mtree import PAGE_ENTRIES, MTree
from slopewise.llm.steps import map_rows
from slopewise.plans.layout import get_max_partitions

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192

SHARD_COMPONENTS = 1 << 22
"""Approximate limit on vector components per shard, so shards hold fewer vectors at high dimensions."""

VECTORS_PER_QUERY = 8
"""Indexed vectors per query in a batch. Limits the batch size so a search uses about as much memory as the shard."""


def quantized(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long. Null, NaN and infinite components become null."""
    doubles = as_column(vector).cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < math.inf, floor(x * scale)))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array such as the output of ``quantized``.
    A query never matches the vector with the same id. Ties are broken by the smaller id, and all candidates
    are returned if there are fewer than ``k``. Scores are exact, but clamped if they overflow 64 bits.

    Vectors that are null or contain a null are skipped. Vectors may be empty or differ in length:
    missing components count as zero. Inputs are deduplicated with ``deduplicate_by_id``, other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        deduplicate_by_id(df.select("vec_id", "vector"), "vec_id")
        for df in (queries, vectors)
    )
    n_vectors, width = vectors.selectExpr(
        "count(*)", "nvl(max(array_size(vector)), 0)"
    ).first()
    n_shards = (
        max(n_vectors // SHARD_VECTORS, n_vectors * width // SHARD_COMPONENTS) + 1
    )
    n_blocks = queries.count() // BLOCK_QUERIES + 1
    grid = _replicate_to_grid(vectors, "shard", n_shards, "block", n_blocks).withColumn(
        "is_query", lit(False)
    )
    grid = grid.unionByName(
        _replicate_to_grid(queries, "block", n_blocks, "shard", n_shards).withColumn(
            "is_query", lit(True)
        )
    )
    cells = grid.selectExpr(
        f"shard * {n_blocks}L + block AS cell", "is_query", "vec_id", "vector"
    )
    n_partitions = min(n_blocks * n_shards, get_max_partitions(vectors.sparkSession))
    partitioned = cells.repartitionById(
        n_partitions, (col("cell") % n_partitions).cast("int")
    )
    partitioned = partitioned.sortWithinPartitions("cell", "is_query", "vec_id")
    schema = "query_id long, vec_id long, score long"
    candidates = map_rows(
        partitioned, lambda rows: _search_cells(rows, k), schema, as_numpy=["vector"]
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _replicate_to_grid(
    rows: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash-partition valid rows along one grid axis and replicate them along the other."""
    if dict(rows.dtypes)["vector"] not in {
        f"array<{dtype}>" for dtype in ("tinyint", "smallint", "int", "bigint")
    }:
        raise TypeError("vector must be an array of integers; see quantized()")
    # Drop invalid rows by exploding null. A filter would make Spark evaluate a computed vector column twice.
    replica_ids = when(all_finite("vector"), sequence(lit(0), lit(n_replicas - 1)))
    return rows.withColumn(replica_col, explode(replica_ids)).selectExpr(
        "bigint(vec_id)",
        "cast(vector AS array<bigint>)",
        f"pmod(hash(vec_id), {n_buckets}) AS {bucket_col}",
        replica_col,
    )


def _search_cells(rows: Iterator[tuple], k: int) -> Iterator[tuple]:
    """Build an M-tree for each cell and run its queries in batches. A cell's vectors must precede its queries."""
    indexed_cell = tree = None
    for (cell, is_query), cell_rows in groupby(rows, lambda row: row[:2]):
        if not is_query:
            indexed_cell = cell
            tree = MTree(*_to_matrix(cell_rows))
        elif cell == indexed_cell:
            # Batching amortizes page access, but each query holds k results, so a large k needs smaller batches.
            for batch in batched(
                cell_rows,
                len(tree.ids) // max(VECTORS_PER_QUERY, min(k, PAGE_ENTRIES)) + 1,
            ):
                results = tree.search(
                    *_to_matrix(batch, tree.points.shape[1]), min(k, len(tree.ids))
                )
                yield from zip(*(column.tolist() for column in results))


def _to_matrix(
    rows: Iterable[tuple], width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of vectors, zero-padded or truncated to ``width`` (default: the longest vector)."""
    ids, vectors = zip(
        *((vec_id, np.array(vector[:width], np.int64)) for *_, vec_id, vector in rows)
    )
    matrix = np.zeros(
        (len(ids), max(map(len, vectors)) if width is None else width), np.int64
    )
    for matrix_row, vector in zip(matrix, vectors):
        matrix_row[: len(vector)] = vector
    return np.array(ids, np.int64), matrix
