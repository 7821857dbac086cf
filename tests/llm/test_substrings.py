"""Tests for substring deduplication using injected duplicate passages."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.llm.substrings import (
    GEAR_TABLE,
    GEAR_SHIFT,
    Chunker,
    dedup_substrings,
    gear_hashes,
)
from tests.llm.helpers import (
    collect_by_id,
    generate_words,
    generate_sentence,
    table,
    extract_words,
)

WORDS = st.text("abc", min_size=1, max_size=3)


@given(st.binary(max_size=60))
def test_gear_hashes_match_rolling_hash_reference(data):
    rolling_hash, expected = 0, []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte]))
            % 2**32
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(WORDS, min_size=50, max_size=50),
    st.lists(st.lists(WORDS, max_size=25), min_size=4, max_size=4),
)
def test_detects_fifty_word_duplicate_in_any_context(passage, contexts):
    chunker = Chunker(50)
    first, second = (
        " ".join(prefix + passage + suffix)
        for prefix, suffix in (contexts[:2], contexts[2:])
    )
    seen_digests = set(chunker.chunks(first.encode())[1])
    offsets, digests = chunker.chunks(second.encode())
    matches = [
        (start, end - start, None)
        for start, end, digest in zip(offsets, offsets[1:], digests)
        if digest in seen_digests
    ]
    assert chunker.rewritten(1, second, *zip(*matches))[3] >= chunker.least_run


def test_removes_only_later_occurrences(spark, small_blocks):
    rng = random.Random(0)
    passage = generate_words(120, -1000)
    phrase = generate_words(20, -1001)
    inserted = {doc_id: (passage, phrase, [])[doc_id % 3] for doc_id in range(90)}
    texts = {
        doc_id: rng.choice(" \n").join(
            generate_words(rng.randrange(60), doc_id)
            + middle
            + generate_words(30, doc_id + 100)
        )
        for doc_id, middle in inserted.items()
    }
    for doc_id, row in collect_by_id(
        dedup_substrings(table(spark, texts.items()))
    ).items():
        assert (row.repeated_words > 0) == (inserted[doc_id] is passage)
        if doc_id == 0 or inserted[doc_id] is not passage:
            assert (row.text, row.removed_words, row.removed_spans) == (
                texts[doc_id],
                0,
                [],
            )
            continue
        ((start, end),) = row.removed_spans
        assert row.text == texts[doc_id][:start] + texts[doc_id][end:]
        assert " ".join(extract_words(texts[doc_id][start:end])) in " ".join(passage)
        assert (
            120 - 26
            <= row.removed_words
            == len(extract_words(texts[doc_id][start:end]))
        )


def test_edge_case_rows(spark):
    long_text = generate_sentence(50_000, 1)
    repeated_words = generate_words(200, 2) * 2
    texts = [
        None,
        "",
        " \n",
        "short",
        "short",
        long_text,
        long_text,
        " ".join(repeated_words),
        "x" * 100_000,
    ]
    result = collect_by_id(
        dedup_substrings(
            table(spark, [*enumerate(texts), (5, long_text), (None, long_text)])
        )
    )
    assert [result[doc_id].text for doc_id in (0, 1, 2, 3, 4, 5, 6, 8)] == [
        *texts[:6],
        "",
        texts[8],
    ]
    assert 200 - 26 <= result[7].removed_words <= 200
    assert Counter(extract_words(result[7].text)) >= Counter(repeated_words[:200])
    assert len(result) == 9


def test_empty_input(spark):
    assert dedup_substrings(table(spark, [])).count() == 0
