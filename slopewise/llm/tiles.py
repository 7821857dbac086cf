"""Tiled pairwise comparison within groups of any size, without materializing a row per pair.

The ``guest`` flag splits a group into *hosts*, which are compared with all other members, and *guests*,
which are compared only with hosts. Both are hash-partitioned into blocks of bounded size, and a *tile* is a
pair of blocks. Every comparison belongs to exactly one tile, and a large group's tiles span all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from slopewise.llm.steps import map_rows, materialize
from slopewise.plans.layout import get_max_partitions

BLOCK_BYTES = 8 << 20
FEWEST_BLOCK_ROWS, MOST_BLOCK_ROWS = 64, 2048
"""Block size grows with sqrt(group size), so medium groups still get many tiles and large ones are replicated less."""

CROWD_BLOCKS = 16
"""A group with more host blocks than this is *skewed*: a second pass costs less than comparing all of its tiles."""

Comparison = Callable[[list[tuple], list[tuple] | None], Iterable[tuple]]
"""Callback that takes a tile's two blocks, or one block and None for a self-comparison."""


def assign_slots(members: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Materialize ``id_cols`` and a slot (the ``seat`` column) for every member with at least one comparison.

    ``members`` must also have ``group_key``, ``guest`` and ``n_bytes``, the size of the member's payload in a
    tile. The payload itself is not needed yet, so it only has to be fetched for members that get a slot.
    """
    group_sizes = members.groupBy("group_key").agg(
        expr("count(*) AS n_members"),
        expr("count_if(guest) AS n_guests"),
        expr("max(n_bytes) AS largest"),
    )
    target_rows = f"least({FEWEST_BLOCK_ROWS} + 2 * sqrt(n_members), {MOST_BLOCK_ROWS})"
    block_rows = (
        f"greatest(1, least({target_rows}, {BLOCK_BYTES} / greatest(largest, 1)))"
    )
    groups = group_sizes.where("n_members > greatest(n_guests, 1)").selectExpr(
        "group_key",
        "largest",
        f"int(ceil((n_members - n_guests) / {block_rows})) AS host_blocks",
        f"int(ceil(n_guests / {block_rows})) AS guest_blocks",
    )
    id_hash = f"hash({', '.join(id_cols)})"
    block = f"if(guest, host_blocks + pmod({id_hash}, guest_blocks), pmod({id_hash}, host_blocks))"
    n_partners = "host_blocks + if(guest, 0, guest_blocks)"
    slot = f"struct(group_key, {block} AS block, {n_partners} AS n_partners, host_blocks, guest_blocks, largest)"
    return materialize(
        members.join(materialize(groups), "group_key").selectExpr(
            *id_cols, f"{slot} AS seat"
        )
    )


def in_skewed_group(count_guests: bool = False) -> Column:
    """Check whether a slot's group is skewed. ``count_guests`` adds guest blocks if there are multiple host blocks."""
    guest_blocks = (
        "if(seat.host_blocks > 1, seat.guest_blocks, 0)" if count_guests else "0"
    )
    return expr(f"seat.host_blocks + {guest_blocks}") > CROWD_BLOCKS


def pair_with_first_block(slots: DataFrame) -> DataFrame:
    """Restrict slots so each block is paired only with its group's first block, which takes linear work."""
    n_partners = expr("if(seat.block = 0, seat.n_partners, 1)")
    return slots.withColumn("seat", col("seat").withField("n_partners", n_partners))


def slots_to_members(slots: DataFrame) -> DataFrame:
    """Convert slots back to the member schema that ``assign_slots`` expects."""
    return slots.selectExpr(
        "* EXCEPT (seat)",
        "seat.group_key",
        "seat.block >= seat.host_blocks AS guest",
        "seat.largest AS n_bytes",
    )


def compare_with_pruning(
    slots: DataFrame,
    compare_slots: Callable[[DataFrame], DataFrame],
    mark_settled: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``compare_slots`` on ``slots``, pruning redundant pairs in skewed groups.

    A linear first pass compares every member of a skewed group with its first block. From those results,
    ``mark_settled`` sets ``settled`` on members (keyed by id columns and ``group_key``) that need no comparison
    with each other. They become the group's guests if that leaves fewer hosts, so all other pairs are still covered.
    The slots passed to ``compare_slots`` also include the ``settled`` column.
    """
    id_cols = slots.drop("seat").columns
    slots = slots.withColumn("settled", lit(False))
    skewed_slots = slots.where(in_skewed_group())
    if skewed_slots.isEmpty():
        return compare_slots(slots)
    first_pass = materialize(
        compare_slots(pair_with_first_block(skewed_slots)).distinct()
    )
    members = materialize(
        mark_settled(slots_to_members(skewed_slots.drop("settled")), first_pass)
    )
    prune_flags = members.groupBy("group_key").agg(
        expr("count_if(settled) > count_if(guest) AS worthwhile")
    )
    members = members.join(materialize(prune_flags), "group_key")
    members = materialize(
        members.withColumn("guest", expr("if(worthwhile, settled, guest)"))
    )
    reassigned_slots = assign_slots(members, [*id_cols, "settled"])
    return first_pass.unionByName(
        compare_slots(slots.where(~in_skewed_group()).unionByName(reassigned_slots))
    )


def compare_in_tiles(slots: DataFrame, compare: Comparison, schema: str) -> DataFrame:
    """Return the rows ``compare`` yields for each tile. Members are passed as tuples of all columns except ``seat``."""
    value_cols = [name for name in slots.columns if name != "seat"]
    tile_key = ["group_key", "low_block", "high_block"]
    replicated = slots.selectExpr(
        "*", "explode(sequence(0, seat.n_partners - 1)) AS partner"
    ).selectExpr(
        "seat.group_key",
        "least(seat.block, partner) AS low_block",
        "greatest(seat.block, partner) AS high_block",
        "seat.block > partner AS in_high_block",
        *value_cols,
    )

    def compare_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, low_block, high_block), members in groupby(rows, lambda row: row[:3]):
            low_rows, high_rows = blocks = [], []
            for member in members:
                blocks[member[3]].append(member[4:])
            if low_block == high_block and len(low_rows) > 1:
                yield from compare(low_rows, None)
            elif low_rows and high_rows:
                yield from compare(low_rows, high_rows)

    # Tiles are few and expensive, so assign each group's tiles round-robin rather than by hash or by size.
    n_partitions = get_max_partitions(slots.sparkSession)
    partition_id = expr(
        f"int(pmod(hash(group_key) + high_block * (high_block + 1L) div 2 + low_block, {n_partitions}))"
    )
    return map_rows(
        replicated.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            *tile_key
        ),
        compare_partition,
        schema,
    )
