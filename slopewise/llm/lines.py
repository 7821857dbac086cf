"""Exact and near-duplicate line removal using a partition-based similarity join (Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, at least one is unchanged by the edits. Segments
are indexed by line length and segment number. Each line probes the index with the few substrings
that could match an unchanged segment, and the resulting candidates are verified by edit distance.

Templated lines share a segment without being near duplicates, which creates skewed groups. Any
segment boundaries are valid as long as all lines with the same key use them, so skewed groups are
split again with boundaries placed in the parts that vary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import comb
from os.path import commonprefix
from statistics import mode

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
)

from slopewise.llm.corpus import WHITESPACE, let, deduplicate_by_id
from slopewise.llm.steps import map_rows, materialize
from slopewise.llm.tiles import (
    compare_in_tiles,
    compare_with_pruning,
    in_skewed_group,
    slots_to_members,
    assign_slots,
)

CHAR_BUCKETS = 64

MIN_RESPLIT_GAIN = 8
"""Factor by which a re-split must reduce candidate pairs to justify replacing one key per line with several."""


def dedup_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on ``\\n``, trimmed for comparison, and ordered by ``doc_id`` and position. Two
    lines are near duplicates if both have at least ``min_chars`` characters and they differ by at
    most ``max_edits`` insertions, deletions or substitutions. An earlier line counts as a match even
    if it is also removed. Blank lines are kept.

    Returns ``doc_id``, the updated ``text``, ``n_exact_removed``, ``n_near_removed``, the zero-based
    positions ``removed_lines``, and a ``document`` struct holding the full input row with the updated
    text. Null and empty texts are returned unchanged, and long lines are not truncated. Documents
    are deduplicated with ``deduplicate_by_id``, and empty input produces empty output.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    unique_docs = deduplicate_by_id(documents)
    texts = unique_docs.select("doc_id", "text")
    lines = (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "raw"))
        .select(
            struct("doc_id", "line_no").alias("place"),
            _trim_whitespace(col("raw")).alias("line"),
        )
        .where("line <> ''")
        .selectExpr("*", "unhex(md5(line)) AS digest", "length(line) AS n_chars")
    )
    unique_lines = materialize(
        lines.groupBy("digest").agg(
            expr("min(place) AS first_place"),
            expr("count(*) > 1 AS repeated"),
            expr("any_value(n_chars) AS n_bytes"),
            expr(f"any_value({_index_keys_sql(max_edits, min_chars)}) AS keys"),
        )
    )
    repeated = materialize(
        unique_lines.where("repeated").select("digest", "first_place")
    )
    exact_dups = (
        lines.join(repeated, "digest")
        .where("place <> first_place")
        .selectExpr("place.*", "true AS exact")
    )
    near_dups = (
        _find_near_duplicates(texts, unique_lines, max_edits)
        .distinct()
        .withColumn("exact", lit(False))
    )
    removals = (
        exact_dups.unionByName(near_dups)
        .groupBy("doc_id")
        .agg(
            expr("sort_array(collect_list(line_no)) AS removed"),
            expr("count_if(exact) AS n_exact"),
        )
    )
    return _remove_lines(unique_docs, materialize(removals))


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance between two strings is at most ``max_edits``.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003). In column ``j`` of the distance
    matrix, bit ``p`` represents row ``j - max_edits + p``. ``v_pos`` and ``v_neg`` mark the positive and
    negative vertical deltas, i.e. the cells that are greater or less than the cell above.
    """
    length_diff = len(left) - len(right)
    top_bit = 2 * max_edits
    if abs(length_diff) > max_edits:
        return False
    band_mask = (2 << top_bit) - 1
    final_diagonal = 1 << (max_edits + length_diff)
    distance = abs(length_diff)
    v_neg = (1 << max_edits) - 1
    v_pos = band_mask ^ v_neg
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = char_masks.get(char, (0, column))
        return mask >> (column - last_column)

    for column in range(-max_edits, len(right)):
        if column + max_edits < len(left):
            next_char = left[column + max_edits]
            char_masks[next_char] = (
                get_match_mask(next_char, column) | 1 << top_bit,
                column,
            )
        if column < 0:
            continue
        match_mask = get_match_mask(right[column], column)
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > max_edits:
            return False
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        diag_shifted = diag_zero >> 1
        v_pos = (h_neg | ~(diag_shifted | h_pos)) & band_mask
        v_neg = diag_shifted & h_pos
    return True


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def _index_keys_sql(max_edits: int, min_chars: int) -> str:
    """Build the SQL expression for a line's keys: its segment index keys, followed by its probe keys."""
    n_segments = max_edits + 1

    def key_sql(length_diff: int, segment: int, shift: int) -> str:
        length = f"bigint(n_chars - {length_diff})"
        start, end = (
            f"({length} * {boundary} div {n_segments})"
            for boundary in (segment, segment + 1)
        )
        return f"xxhash64({length}, {segment}, substring(line, {start} + {1 + shift}, {end} - {start}))"

    indexed = [(0, segment, 0) for segment in range(n_segments)]
    # At least one unchanged segment has no more edits on either side than there are segments on that side.
    probed = [
        (length_diff, segment, shift)
        for length_diff in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]
    return f"if(n_chars >= {min_chars}, array({', '.join(key_sql(*spec) for spec in indexed + probed)}), NULL)"


def _find_near_duplicates(
    texts: DataFrame, unique_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of distinct lines that are near duplicates of an earlier line. Positions may repeat."""
    members = unique_lines.selectExpr(
        "first_place.*", "n_bytes", "posexplode(keys) AS (key_no, group_key)"
    )
    members = members.withColumn("guest", col("key_no") > max_edits)
    slots = _split_skewed_groups(
        texts, assign_slots(members, ["doc_id", "line_no"]), max_edits
    )
    return compare_with_pruning(
        slots, partial(_verified, texts, max_edits), _mark_resolved
    )


def _split_skewed_groups(
    texts: DataFrame, seats: DataFrame, max_edits: int
) -> DataFrame:
    """Re-split skewed groups on per-group segment boundaries until the gain is too small.

    Returns the updated slot assignments. Near duplicates still share at least one group.
    """

    def choose_boundaries(samples: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, bounds)
            for key, lines in samples
            if (bounds := _choose_segment_boundaries(lines, max_edits + 1))
        )

    while not (skewed := seats.where(in_skewed_group(count_guests=True))).isEmpty():
        skewed = materialize(_with_lines(texts, skewed))
        hash_ordered_lines = expr(
            "sort_array(collect_list(struct(xxhash64(line), line))).line"
        )
        samples = (
            skewed.where("seat.block = 0")
            .groupBy("seat.group_key")
            .agg(hash_ordered_lines.alias("lines"))
        )
        boundaries = materialize(
            map_rows(samples, choose_boundaries, "group_key long, cuts array<int>")
        )
        if boundaries.isEmpty():
            break
        members = materialize(
            _rekey_by_segments(
                slots_to_members(skewed).join(boundaries, "group_key"), max_edits
            )
        )
        unchanged_slots = seats.join(
            boundaries, expr("seat.group_key = group_key"), "left_anti"
        )
        seats = materialize(
            unchanged_slots.unionByName(assign_slots(members, ["doc_id", "line_no"]))
        )
    return seats


def _choose_segment_boundaries(sample: list[str], n_segments: int) -> list[int] | None:
    """Return boundaries from 0 to the line length that balance entropy across segments, or None if the gain is low."""
    length = mode(map(len, sample))
    lines = [line for line in sample if len(line) == length]
    code_points = _code_points("".join(lines)).reshape(len(lines), length)
    n_matches = (code_points[1:] == code_points[:-1]).sum(axis=0)
    entropy = np.log(len(lines) / (n_matches + 1))
    thresholds = entropy.sum() * np.arange(1, n_segments) / n_segments
    bounds = [
        0,
        *np.searchsorted(entropy.cumsum() - entropy / 2, thresholds).tolist(),
        length,
    ]
    groups = Counter(
        (i, line[start:end])
        for i, (start, end) in enumerate(pairwise(bounds))
        for line in lines
    )
    return (
        bounds
        if MIN_RESPLIT_GAIN * sum(comb(size, 2) for size in groups.values())
        < comb(len(lines), 2)
        else None
    )


def _rekey_by_segments(members: DataFrame, max_edits: int) -> DataFrame:
    """Re-key each skewed group by the segments between its ``cuts``.

    All lines probe the new keys, but probe-only (``guest``) lines are not indexed.
    """
    probes = (
        members.withColumn("segment", expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("shift", expr("explode(sequence(-segment, segment))"))
        .where(
            f"abs(length(line) - element_at(cuts, -1) - shift) <= {max_edits} - segment"
        )
    )
    segment_sql = (
        "substring(line, cuts[segment] + shift + 1, cuts[segment + 1] - cuts[segment])"
    )
    keyed = probes.withColumn(
        "group_key", expr(f"xxhash64(group_key, segment, {segment_sql})")
    )
    return keyed.groupBy("doc_id", "line_no", "group_key").agg(
        expr("every(guest OR shift <> 0) AS guest"),
        expr("max(length(line)) AS n_bytes"),
    )


def _mark_resolved(members: DataFrame, repeats: DataFrame) -> DataFrame:
    """Flag known duplicates as ``settled`` so that comparisons between them can be skipped."""
    resolved = repeats.withColumn("settled", lit(True))
    return members.join(resolved, ["doc_id", "line_no"], "left").fillna(
        {"settled": False}
    )


def _verified(texts: DataFrame, max_edits: int, seats: DataFrame) -> DataFrame:
    """Return the positions of candidate lines that are near duplicates of an earlier line in the same tile."""
    candidates = _with_lines(texts, seats).select(
        "doc_id", "line_no", "settled", "line", "seat"
    )
    return compare_in_tiles(
        candidates, partial(_verify_tile, max_edits), "doc_id long, line_no int"
    )


def _with_lines(texts: DataFrame, seats: DataFrame) -> DataFrame:
    """Add the ``line`` text to each slot in ``seats``, splitting each document only once."""
    entry = struct(*seats.drop("doc_id").columns)
    slots_by_doc = materialize(
        seats.groupBy("doc_id").agg(collect_list(entry).alias("seats"))
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "seats",
            lambda slot: slot.withField(
                "line", _trim_whitespace(lines[slot["line_no"]])
            ),
        )

    return texts.join(slots_by_doc, "doc_id").select(
        "doc_id", inline(let(split("text", "\n"), attach_lines))
    )


def _verify_tile(
    max_edits: int, low: list[tuple], high: list[tuple] | None
) -> Iterator[tuple]:
    """Yield ``(doc_id, line_no)`` for each line in a tile that is a near duplicate of an earlier one."""
    members = sorted(
        (*member, side)
        for side, block in enumerate((low, high or ()))
        for member in block
    )
    *_, lines, sides = zip(*members)
    sides = np.array(sides)
    histograms = np.array([_char_histogram(line) for line in lines], np.int32)
    for i, (doc_id, line_no, is_resolved, line, side) in enumerate(
        members[1:], start=1
    ):
        if is_resolved:
            continue
        # An edit changes at most two character counts, which cheaply filters out most non-matches.
        is_candidate = (
            np.abs(histograms[:i] - histograms[i]).sum(axis=1) <= 2 * max_edits
        )
        if high:
            is_candidate &= sides[:i] != side
        candidates = (lines[j] for j in np.flatnonzero(is_candidate))
        # Exclude self-matches: a repetitive line can probe one of its own segments.
        if any(
            other != line
            and within_edit_distance(*_strip_common_affixes(other, line), max_edits)
            for other in candidates
        ):
            yield doc_id, line_no


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from two lines, which preserves their edit distance."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _char_histogram(line: str) -> np.ndarray:
    return np.bincount(_code_points(line) % CHAR_BUCKETS, minlength=CHAR_BUCKETS)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _remove_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = when(isnull("removed"), col("row.text")).otherwise(
        let(split("row.text", "\n"), rebuild_text)
    )
    joined = documents.select("doc_id", struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    return joined.withColumn("text", text).select(
        "doc_id",
        "text",
        expr("nvl(n_exact, 0) AS n_exact_removed"),
        expr("nvl(array_size(removed) - n_exact, 0) AS n_near_removed"),
        expr("nvl(removed, array()) AS removed_lines"),
        col("row").withField("text", col("text")).alias("document"),
    )
