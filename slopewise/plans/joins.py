"""Lookup and as-of joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
)

from slopewise.frames import cached
from slopewise.plans.layout import (
    range_partition_and_sort,
    get_max_partitions,
    with_origin_salt,
)
from slopewise.sinks.folders import checkpoint

BROADCAST_VALUES = 8_000_000
"""Maximum size of a broadcast table, in 8-byte values."""

ROW_OVERHEAD = 6
"""Spark's overhead for a row with a few arrays or structs, in 8-byte values."""

SALTS_PER_TASK = 8
"""Salt buckets are hashed to tasks, so each must be much smaller than one task's share to balance the load."""

PAGE_VERSIONS = 4095
"""Maximum versions of a key collected into one row. A binary search finds any of them in 12 probes."""

PAGES_PER_TASK = 64


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    n_entries: int,
    entry_size: int,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key.

    The caller supplies the table's measured size: at most ``n_entries`` entries of ``entry_size``
    values. A small table is broadcast. Otherwise both sides are shuffled, and hot keys are salted
    across as many tasks as needed. ``how`` must be a join type that drops unmatched lookup rows:
    inner, left, left_semi or left_anti.
    """
    spark = rows.sparkSession
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        broadcast_enabled
        and n_entries * (entry_size + ROW_OVERHEAD) <= BROADCAST_VALUES
    ):
        return rows.join(broadcast(table), list(on), how)
    hot_keys = broadcast(_find_hot_keys(rows, on))
    # Null join keys never match, so any salt can be used to distribute them.
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in on)
    salt_expr = f"if({has_null_key}, _origin, _origin % coalesce(_n_salts, 1))"
    salted_df = (
        with_origin_salt(rows)
        .join(hot_keys, list(on), "left")
        .selectExpr("* EXCEPT (_origin, _n_salts)", f"{salt_expr} AS _salt")
    )
    replicated_df = table.join(hot_keys, list(on), "left").selectExpr(
        "* EXCEPT (_n_salts)",
        "explode(sequence(0, coalesce(_n_salts, 1) - 1)) AS _salt",
    )
    # Force a sort-merge join, or Spark might still broadcast the table based on its compressed file size.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that need salting, with their salt bucket count in ``_n_salts``.

    Given ``n`` rows, only the ``k`` most frequent keys can have more than ``n / k`` rows. A single count
    therefore finds every hot key, and the result size is bounded by the task count.
    """
    spark = rows.sparkSession
    n_buckets = SALTS_PER_TASK * get_max_partitions(spark)
    key_counts = rows.groupBy(*on).agg(expr("count(*) AS _size")).orderBy(desc("_size"))
    top_keys = checkpoint(key_counts.limit(n_buckets))
    bucket_size = (top_keys.agg(F.sum("_size")).first()[0] or 0) // n_buckets + 1
    hot_keys = top_keys.where(f"_size > {bucket_size}")
    return hot_keys.selectExpr(
        "* EXCEPT (_size)", f"int(ceil(_size / {bucket_size})) AS _n_salts"
    )


class SizeSplit(NamedTuple):
    """Rows split into ``small`` and ``large`` groups. ``large`` is None if there are no large groups."""

    small: DataFrame
    large: DataFrame | None
    n_rows: int
    n_large_rows: int
    largest_size: int


def split_by_size(rows: DataFrame, key: str, max_rows: int) -> SizeSplit:
    """Separate groups with at most ``max_rows`` rows from larger groups. The key must not be null."""
    sizes = (
        rows.groupBy(key)
        .agg(count("*").alias("_size"))
        .selectExpr("*", f"_size > {max_rows} AS _large")
    )
    with cached(
        sizes.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    ) as sizes:
        totals = sizes.selectExpr(
            "sum(_size)", "sum(if(_large, _size, 0))", "max(_size)", "count_if(_large)"
        )
        *stats, n_large = (total or 0 for total in totals.first())
        if not n_large:
            return SizeSplit(rows, None, *stats)
        large_keys = checkpoint(sizes.where("_large").select(key))
    small_df, large_df = (
        lookup_join(rows, large_keys, [key], how, n_large, 1)
        for how in ("left_anti", "left_semi")
    )
    return SizeSplit(small_df, large_df, *stats)


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[str],
    version_size: int,
) -> DataFrame:
    """Add a ``version`` struct with the latest version of each row's ``key`` as of ``time_col``.

    Versions are sorted by ``order``, whose first column is the effective-from time. The struct is
    null if no version applies. Each version holds at most ``version_size`` values.

    A key's versions are collected into a sorted page that each row binary-searches, which avoids
    join fan-out. A key with too many versions is split across several pages, and a recursive as-of
    join against the first entry of each page selects the right one.
    """
    fields = [*order, *(name for name in versions.columns if name not in (key, *order))]
    entries = sort_array(collect_list(struct(*fields))).alias("_entries")
    split = split_by_size(versions.dropna(subset=[key, order[0]]), key, PAGE_VERSIONS)
    on = [key]
    pages = split.small.groupBy(key).agg(entries)
    if split.large is not None:
        # In a recursive call, the versions are page index entries that already have a page column.
        page_col = "_page_of_pages" if "_page" in fields else "_page"
        on = [key, page_col]
        default_page = lit(-1).cast("bigint")
        paged_versions = _with_page_numbers(
            split.large, key, order, split.n_large_rows, page_col
        )
        large_key_pages = checkpoint(paged_versions.groupBy(*on).agg(entries))
        page_index = large_key_pages.select(
            *on, *(col("_entries")[0][name].alias(name) for name in order)
        )
        rows = as_of_join(
            rows, page_index, key, time_col, order, len(page_index.columns)
        )
        rows = rows.withColumn(
            page_col, coalesce(f"version.{page_col}", default_page)
        ).drop("version")
        pages = pages.withColumn(page_col, default_page).unionByName(large_key_pages)
    pages = pages.withColumn("_times", col("_entries")[order[0]])
    joined_df = lookup_join(
        rows, pages, on, "left", split.n_rows, version_size + 1
    ).withColumn("_last", lit(-1))
    for power in reversed(range(min(split.largest_size, PAGE_VERSIONS).bit_length())):
        probe = f"_last + {2**power}"
        joined_df = joined_df.withColumn(
            "_last", expr(f"if(get(_times, {probe}) <= `{time_col}`, {probe}, _last)")
        )
    return joined_df.selectExpr("*", "get(_entries, _last) AS version").drop(
        "_entries", "_times", "_last", *on[1:]
    )


def _with_page_numbers(
    versions: DataFrame, key: str, order: Sequence[str], n_versions: int, page_col: str
) -> DataFrame:
    """Add ``page_col``, a page number shared by up to ``PAGE_VERSIONS`` consecutive versions of a key."""
    n_partitions = n_versions // (PAGE_VERSIONS * PAGES_PER_TASK) + 1
    df = range_partition_and_sort(versions, [key, *order], n_partitions).selectExpr(
        "*", "spark_partition_id() AS _part"
    )
    row_index = row_number().over(Window.partitionBy(key, "_part").orderBy(*order)) - 1
    return df.withColumn(
        page_col, floor(row_index / PAGE_VERSIONS) * n_partitions + col("_part")
    )
