"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.llm import jaccard
from slopewise.llm.jaccard import _Similarity, drop_near_duplicates, jaccard_components
from tests.helpers import assert_table
from tests.llm.helpers import generate_words, table

SCHEMA = "doc_id long, n_shingles long, component_id long, n_links long"


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components(rows, length, percent):
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in rows}
    components, n_links = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for left, right in combinations(shingle_sets, 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], percent):
            n_links[left] += 1
            n_links[right] += 1
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates():
    """Generate chains of near-duplicate documents of varying length, many of which share a common passage."""
    rng, texts = random.Random(5), []
    for seed, size in enumerate([1, 3, 4, 5, 9, 12, 20, 30, 45, 60, 90, 150, 150, 400]):
        variants = [
            generate_words(size, seed) + (generate_words(40, 99) if seed % 2 else [])
        ]
        for _ in range(60 if size == 90 else 14):
            words = list(rng.choice(variants))
            pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = generate_words(
                rng.randrange(size // 6 + 2), rng.randrange(10**6)
            )
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    return list(zip(rng.sample(range(-100, 10**4), len(texts)), texts))


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80), (1, 51)])
def test_components_and_link_counts_match_brute_force(
    spark, small_blocks, length, percent
):
    rows = generate_near_duplicates()
    assert_table(
        jaccard_components(table(spark, rows), length, percent),
        SCHEMA,
        brute_force_components(rows, length, percent),
    )


def test_components_are_unchanged_without_link_counting(spark, small_blocks):
    rows = generate_near_duplicates()
    result = jaccard_components(table(spark, rows), count_links=False)
    assert_table(
        result,
        SCHEMA.removesuffix(", n_links long"),
        [row[:3] for row in brute_force_components(rows, 5, 80)],
    )


def test_linking_near_duplicate_tile_takes_one_intersection_per_merge(monkeypatch):
    similarity = _Similarity(5, 80, count_links=False)
    original_overlaps = jaccard._overlaps
    compared = []
    monkeypatch.setattr(
        jaccard,
        "_overlaps",
        lambda query, others: compared.extend(others)
        or original_overlaps(query, others),
    )
    texts = [
        " ".join([*generate_words(50, 1), str(node)]).encode() for node in range(200)
    ]
    members = [
        (node, 1, similarity.shingles(text).tobytes(), False)
        for node, text in enumerate(texts)
    ]
    assert [
        root for _, _, root in similarity.link_tile(members[:100], members[100:])
    ] == [0] * 200
    assert len(compared) == 199


def test_dense_cluster_at_band_boundary_matches_brute_force_link_counts(
    spark, small_blocks
):
    rng, texts = random.Random(2), []
    # At an 85% threshold, a size band ends at 130 shingles.
    for seed in range(150):
        words = generate_words(131, -1) + generate_words(rng.randrange(6), seed + 2)
        for pos in rng.sample(range(131), rng.choice([0, 0, 0, 0, 1, 1, 2, 3])):
            words[pos] = f"{seed}-{pos}"
        texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rows = list(enumerate(texts))
    assert_table(
        jaccard_components(table(spark, rows), 4, 85),
        SCHEMA,
        brute_force_components(rows, 4, 85),
    )


def test_clique_links_are_counted_without_pairwise_comparison(
    spark, small_blocks, monkeypatch
):
    original_links = jaccard._links_in_tiles
    assignment_counts = []
    monkeypatch.setattr(
        jaccard,
        "_links_in_tiles",
        lambda *args: assignment_counts.append(args[-1].count())
        or original_links(*args),
    )
    rows = [
        (doc_id, " ".join([*generate_words(60, 1), str(doc_id)]))
        for doc_id in range(400)
    ]
    assert_table(
        jaccard_components(table(spark, rows)),
        SCHEMA,
        [(doc_id, 57, 0, 399) for doc_id, _ in rows],
    )
    assert assignment_counts == [0]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 59), max_size=9), min_size=2, max_size=12),
    st.integers(51, 100),
)
def test_all_clique_pairs_meet_threshold(diffs, percent):
    shingle_sets = [set(range(40)) ^ diff for diff in diffs]
    block = [
        (node, 1, np.array(sorted(hashes), np.uint64).tobytes(), False)
        for node, hashes in enumerate(shingle_sets)
    ]
    clique = [
        shingle_sets[node]
        for node, _ in _Similarity(1, percent).clique_members(block[:3], block)
    ]
    assert all(
        meets_jaccard_threshold(left, right, percent)
        for left, right in combinations(clique, 2)
    )


def test_edge_case_rows_and_inclusive_threshold(spark):
    words = generate_words(24, 1)
    long_doc = generate_words(60_000, 2)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\vwords",
        "É",
        "é",
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    # 17 of 20 shingles is exactly the 85% threshold; 17 of 21 is below it.
    texts += [
        " ".join(words[:20]),
        " ".join(words[:23]),
        " ".join([*generate_words(4, 3), *words[:20]]),
    ]
    rows = list(enumerate(texts))
    result = jaccard_components(
        table(spark, [*rows, rows[4], (None, "two words")]), 4, 85
    )
    assert_table(result, SCHEMA, brute_force_components(rows, 4, 85))
    assert [row.component_id for row in result.sort("doc_id").collect()] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
    ]


def test_keeps_one_document_per_component(spark):
    df = table(
        spark,
        [(doc_id, "the same text") for doc_id in range(5, 900)]
        + [(1, "another"), (2, None)],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 5]


def test_empty_input(spark):
    assert_table(jaccard_components(table(spark, [])), SCHEMA, [])


def test_rejects_threshold_of_50_percent(spark):
    with pytest.raises(ValueError, match="from 51 to 100"):
        jaccard_components(table(spark, []), percent=50)


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 120),
    st.integers(0, 20),
    st.integers(0, 20),
    st.integers(0, 10**6),
    st.booleans(),
)
def test_similar_sets_share_more_keys_than_can_be_pruned(
    n_common, n_left, n_right, seed, interleaved
):
    percent = 100 * n_common // (n_common + n_left + n_right)
    similarity = _Similarity(1, max(percent, 51))
    words = sorted(
        (f"{seed}-{n}".encode() for n in range(n_common + n_left + n_right)),
        key=similarity.shingles,
    )
    # Worst case: the differing words come first in hash order, either consecutively or at alternating positions.
    words = words[1::2] + words[::2] if interleaved else words
    texts = words[n_left:], words[:n_left] + words[n_left + n_right :]
    left, right = similarity.profiles(enumerate(b" ".join(text) for text in texts))
    assert percent <= 50 or len(set(left[4]) & set(right[4])) > max(left[3], right[3])
