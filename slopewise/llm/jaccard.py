"""Jaccard similarity self-join on word shingles, using size bands and tiled comparisons.

Similar sets have similar sizes, so each set is compared only within its size band and with the band
below. Within a tile, each set is hashed to a bitmap. The Hamming distance between two bitmaps gives
an upper bound on the overlap of their sets (Sandes, Teodoro and Melo, 2020), and exact intersections
of the sorted arrays are computed only for pairs that pass this filter.

Size bands alone would still leave a constant fraction of all pairs to compare, so the corpus is first
partitioned into *candidate components*. No matching pair can span two candidate components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from slopewise.llm.components import connected_components
from slopewise.llm.corpus import deduplicate_by_id
from slopewise.llm.steps import map_rows, materialize
from slopewise.llm.tiles import (
    pair_with_first_block,
    compare_in_tiles,
    compare_with_pruning,
    in_skewed_group,
    slots_to_members,
    assign_slots,
)

BITS_PER_SHINGLE = 8
"""Bitmap width scales with set size. A fixed width would saturate on long texts and prune nothing."""

SHINGLES_PER_SPARE_KEY = 10
"""Each spare key lets a set drop one frequent key, so that boilerplate does not merge candidate components."""

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MEMBER_COLUMNS = ("node", "n_copies", "visitor")
"""Columns describing a set in a band. ``visitor`` flags sets replicated from the band above, which are
compared with each other only in that band."""


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Each document is represented by the 64-bit hashes of its distinct ``shingle_words``-word shingles,
    after ASCII lowercasing; a shorter text forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent (51 to 100). ``n_links`` is the number of linked
    documents, and ``component_id`` is the smallest id in the document's connected component.
    Links within a large group of nearly identical texts are counted in linear time. If ``count_links``
    is false, ``n_links`` is omitted. The components are unchanged, but sets already known to be
    connected are not compared, which also prunes most pairs in large groups of less similar variants.

    Null or blank text has an empty set and no links. Texts are never truncated. Ids are deduplicated
    with ``deduplicate_by_id``, other columns are ignored, and empty input yields empty output.
    """
    measure = _Similarity(shingle_words, percent, count_links)
    texts = deduplicate_by_id(documents.select("doc_id", "text")).selectExpr(
        "bigint(doc_id)", "binary(text)"
    )
    signatures = materialize(
        map_rows(
            texts,
            measure.profiles,
            "doc_id long, n_shingles long, digest binary, n_spare int, keys array<long>",
        )
    )
    # Deduplicate identical sets so each is compared once, represented by its smallest doc_id.
    distinct_sets = materialize(
        signatures.groupBy("digest", "n_shingles").agg(
            expr("min(doc_id) AS node"), expr("count(*) AS n_copies")
        )
    )
    slots = _assign_size_bands(
        distinct_sets.join(
            _find_candidate_components(signatures, distinct_sets), "node"
        ),
        percent,
    )
    if count_links:
        links = materialize(_find_all_links(texts, measure, slots))
    else:
        links = materialize(
            compare_with_pruning(
                slots, partial(_links_in_tiles, texts, measure), _mark_resolved
            )
        )
    link_counts = links.groupBy("node").agg(expr("sum(n_partners) AS n_partners"))
    assignments = (
        distinct_sets.join(link_counts, "node", "left")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .where("n_shingles > 0 AND (n_copies > 1 OR n_partners > 0)")
        .selectExpr(
            "digest",
            "nvl(component, node) AS component_id",
            "n_copies - 1 + nvl(n_partners, 0) AS n_links",
        )
    )
    result = signatures.join(materialize(assignments), "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` cluster, preserving all columns."""
    unique_docs = deduplicate_by_id(documents)
    components = jaccard_components(
        unique_docs, shingle_words, percent, count_links=False
    )
    duplicate_ids = components.where("doc_id <> component_id").select("doc_id")
    packed = unique_docs.select("doc_id", struct("*").alias("row"))
    return packed.join(materialize(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _find_candidate_components(
    signatures: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Return ``(node, component)`` for sets that may have a link. Linked sets always share a component.

    Linked sets share more keys than either one's ``n_spare``. Each can therefore drop its ``n_spare``
    most frequent keys and still retain their rarest shared key. That key connects both to the same
    ``hub``, the smallest document id with the key. Most sets have no shared keys left after pruning.
    """
    postings = signatures.selectExpr(
        "doc_id AS node", "n_spare", "explode(keys) AS key"
    )
    key_counts = postings.groupBy("key").agg(
        expr("count(*) AS frequency"), expr("min(node) AS hub")
    )
    shared_keys = postings.join(materialize(key_counts.where("frequency > 1")), "key")
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), "hub")
    )
    edges = (
        shared_keys.withColumn("place", frequency_rank)
        .where("place > n_spare")
        .select("node", "hub")
        .distinct()
    )
    return connected_components(edges.join(distinct_sets, "node", "left_semi"))


def _assign_size_bands(candidates: DataFrame, percent: int) -> DataFrame:
    """Assign each set to its own size band and, as a ``guest``, to the band below, within its candidate component."""
    # Bands are slightly wider than the maximum size ratio of linked sets, so rounding cannot put them two bands apart.
    band_expr = f"floor(ln(n_shingles) / {math.log(100 / percent) + 1e-9}D)"
    members = materialize(candidates.drop("digest")).selectExpr(
        "*", "explode(array(false, true)) AS guest"
    )
    members = members.selectExpr(
        "*",
        f"struct(component, {band_expr} - int(guest) AS band) AS group_key",
        "8 * n_shingles AS n_bytes",
    )
    return assign_slots(members.withColumn("visitor", col("guest")), MEMBER_COLUMNS)


def _find_all_links(
    texts: DataFrame, measure: _Similarity, seats: DataFrame
) -> DataFrame:
    """Count every link once, skipping pairwise comparisons within each skewed group's clique.

    Returns the same schema as ``_links_in_tiles``. Clique members are all linked to each other, so
    their link counts follow from the clique size. They become the group's ``guest`` rows if that leaves
    fewer non-guest rows. All other pairs are still compared in tiles.
    """
    skewed_slots = seats.where(in_skewed_group())
    if skewed_slots.isEmpty():
        return _links_in_tiles(texts, measure, seats)
    shingled_slots = _with_shingles(texts, measure, pair_with_first_block(skewed_slots))
    clique_nodes = materialize(
        compare_in_tiles(
            shingled_slots, measure.clique_members, "node long, visitor boolean"
        )
    )
    members = slots_to_members(skewed_slots).join(
        clique_nodes.withColumn("in_clique", lit(True)), ["node", "visitor"], "left"
    )
    members = materialize(members.fillna({"in_clique": False}))
    cliques = members.groupBy("group_key").agg(
        expr("min(node) FILTER (WHERE in_clique) AS root"),
        expr("sum(if(in_clique, n_copies, 0)) AS n_documents"),
        expr("sum(if(in_clique AND visitor, n_copies, 0)) AS n_visiting"),
        expr("count_if(in_clique) > count_if(visitor) AS worthwhile"),
    )
    members = members.join(materialize(cliques), "group_key")
    members = materialize(
        members.withColumn("guest", expr("if(worthwhile, in_clique, visitor)"))
    )
    clique_links = members.where("worthwhile AND in_clique").selectExpr(
        "node", "n_documents - if(visitor, n_visiting, n_copies) AS n_partners", "root"
    )
    remaining_slots = seats.where(~in_skewed_group()).unionByName(
        assign_slots(members, MEMBER_COLUMNS)
    )
    return clique_links.unionByName(_links_in_tiles(texts, measure, remaining_slots))


def _mark_resolved(members: DataFrame, found: DataFrame) -> DataFrame:
    """Flag each band's largest component under the ``found`` links as ``settled``, so its pairs can be skipped."""
    labelled = members.join(
        connected_components(found.select("node", "root")), "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    sizes = labelled.groupBy("group_key", "component").count()
    largest = sizes.groupBy("group_key").agg(
        expr("max(struct(count, component)).component AS main")
    )
    return labelled.join(materialize(largest), "group_key").withColumn(
        "settled", expr("component = main")
    )


def _links_in_tiles(
    texts: DataFrame, measure: _Similarity, seats: DataFrame
) -> DataFrame:
    """Return, per tile, each linked set's number of linked documents and the smallest id in its local component."""
    shingled_slots = _with_shingles(texts, measure, seats)
    return compare_in_tiles(
        shingled_slots, measure.link_tile, "node long, n_partners long, root long"
    )


def _with_shingles(
    texts: DataFrame, measure: _Similarity, seats: DataFrame
) -> DataFrame:
    """Return ``(node, n_copies, shingles, visitor, seat)`` for each slot, shingling each text only once."""
    slots_by_node = materialize(
        seats.groupBy("node", "n_copies").agg(collect_list(struct("visitor", "seat")))
    )
    candidate_texts = texts.join(
        slots_by_node.toDF("doc_id", "n_copies", "seats"), "doc_id"
    )

    def shingle_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (node, n_copies, measure.shingles(text).tobytes(), slots)
            for node, text, n_copies, slots in rows
        )

    schema = f"node long, n_copies long, shingles binary, seats {dict(candidate_texts.dtypes)['seats']}"
    return map_rows(candidate_texts, shingle_rows, schema).selectExpr(
        "* EXCEPT (seats)", "inline(seats)"
    )


@dataclass(frozen=True)
class _Similarity:
    """Executor-side Jaccard computations for a given shingle length and threshold."""

    shingle_words: int
    percent: int
    count_links: bool = True

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and percent must be from 51 to 100"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the distinct shingle hashes of ``text`` in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _combine_hashes(hashes[:-1], word_hashes[offset:])
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def profiles(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each document's id, set size, set digest, number of spare keys and prefix-filter keys.

        Each key combines a shingle with its successor in hash order. The successor can come from
        anywhere in the text, so common phrases do not produce frequent keys. A shingle present in only
        one of two sets invalidates at most two keys in that set and one in the other. A set's first
        ``max_unmatched + k`` keys therefore include the first ``k`` it shares with any linked set.
        """
        for doc_id, text in rows:
            shingles = self.shingles(text)
            size = len(shingles)
            max_unmatched = 2 * (100 - self.percent) * size // 100
            prefix = np.append(shingles, np.uint64(0))[
                : max_unmatched + size // SHINGLES_PER_SPARE_KEY + 2
            ]
            min_match_size = -(-size * self.percent // 100)
            n_spare = min(
                min_match_size // SHINGLES_PER_SPARE_KEY, size - max_unmatched - 1
            )
            keys = _combine_hashes(prefix[:-1], prefix[1:]).view(np.int64)
            yield doc_id, size, xxhash.xxh3_128_digest(shingles), n_spare, keys

    def link_tile(
        self, left_block: list[tuple], right_block: list[tuple] | None
    ) -> Iterator[tuple]:
        """Find the links in a tile and aggregate them into one row per linked set."""
        nodes, n_copies, buffers, is_replica = zip(*left_block, *(right_block or ()))
        nodes, n_copies, is_replica = (
            np.array(nodes),
            np.array(n_copies),
            np.array(is_replica),
        )
        sets = [np.frombuffer(shingles, np.uint64) for shingles in buffers]
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = _build_bitmaps(sets)
        link_counts = np.zeros_like(n_copies)
        roots = nodes.copy()
        for i in range(len(left_block)):
            start = len(left_block) if right_block else i + 1
            total_sizes = sizes[i] + sizes[start:]
            hamming_distances = np.bitwise_count(bitmaps[i] ^ bitmaps[start:]).sum(
                axis=1, dtype=np.int64
            )
            candidates = start + np.flatnonzero(
                self._suffices((total_sizes - hamming_distances) // 2, total_sizes)
            )
            if is_replica[i]:
                candidates = candidates[~is_replica[candidates]]
            if not candidates.size:
                continue
            for batch in (
                [candidates]
                if self.count_links
                else _iter_unconnected_batches(i, candidates, roots)
            ):
                overlaps = _overlaps(sets[i], [sets[j] for j in batch])
                linked = batch[self._suffices(overlaps, sizes[i] + sizes[batch])]
                link_counts[i] += n_copies[linked].sum()
                link_counts[linked] += n_copies[i]
                roots_to_merge = np.unique(np.append(roots[linked], roots[i]))
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        return zip(
            *(
                column[link_counts > 0].tolist()
                for column in (nodes, link_counts, roots)
            )
        )

    def clique_members(
        self, first_block: list[tuple], other_block: list[tuple] | None
    ) -> Iterator[tuple]:
        """Yield the sets in a block that are close enough to their group's consensus set to form a clique.

        The consensus set contains the shingles present in a majority of the group's first block. Two sets
        share all of it except what either is missing, so each may use half of the difference that the
        threshold allows for a pair.
        """
        all_shingles = np.frombuffer(
            b"".join(shingles for _, _, shingles, _ in first_block), np.uint64
        )
        shingles, counts = np.unique(all_shingles, return_counts=True)
        consensus = shingles[2 * counts > len(first_block)]
        if consensus.size:
            nodes, _, buffers, is_replica = zip(*(other_block or first_block))
            sets = [np.frombuffer(shingles, np.uint64) for shingles in buffers]
            sizes = np.array([len(shingles) for shingles in sets])
            yield from compress(
                zip(nodes, is_replica),
                self._suffices(
                    2 * _overlaps(consensus, sets) - consensus.size, 2 * sizes
                ),
            )

    def _suffices(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (total_sizes - overlaps)


def _iter_unconnected_batches(
    one: int, others: np.ndarray, roots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``others`` in growing batches, rechecking ``roots`` each time to skip those already connected to ``one``."""
    batch_size = 1
    while (others := others[roots[others] != roots[one]]).size:
        yield others[:batch_size]
        others = others[batch_size:]
        batch_size = 8 * batch_size


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive pair hashes."""
    return (first ^ (first >> np.uint64(29))) * ODD_MULTIPLIER + second


def _build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap of 64-bit words per set. A bit that differs between two implies a shingle in only one set."""
    width = 64 * (BITS_PER_SHINGLE * max(map(len, sets)) // 64 + 1)
    bits = np.zeros((len(sets), width), bool)
    for row, shingles in zip(bits, sets):
        row[shingles % width] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted array ``one`` with each array in ``others``."""
    values = np.concatenate(others)
    is_present = one.take(one.searchsorted(values), mode="clip") == values
    return np.add.reduceat(
        is_present, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64
    )
