"""Tests for line deduplication against brute-force pairwise edit distances."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from slopewise.llm.lines import (
    _strip_common_affixes,
    _choose_segment_boundaries,
    _verified,
    dedup_lines,
    within_edit_distance,
)
from tests.llm.helpers import collect_by_id, generate_sentence, table


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for column, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[column + 1] + 1,
                    prev_row[column] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(line, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1500, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_reference(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@settings(max_examples=500, deadline=None)
@given(st.text("ab😀", max_size=8), st.text("ab😀", max_size=8))
def test_stripping_common_affixes_preserves_edit_distance(left, right):
    assert edit_distance(*_strip_common_affixes(left, right)) == edit_distance(
        left, right
    )


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    spark, small_blocks, max_edits
):
    rng = random.Random(max_edits)
    base_lines = [generate_sentence(size, size) for size in (1, 2, 3, 4)] + [
        "ab" * 8,
        "a" * 11,
    ]
    documents = {
        doc_id: [
            add_typos(rng.choice(base_lines), rng.randrange(6), rng).strip()
            for _ in range(4)
        ]
        for doc_id in range(50)
    }
    seen, expected = [], {}
    for doc_id, lines in documents.items():
        retained_lines = []
        for line in lines:
            near_matches = (
                min(len(line), len(prev)) >= 10
                and edit_distance(line, prev) <= max_edits
                for prev in seen
            )
            if not line or not (line in seen or any(near_matches)):
                retained_lines.append(line)
            seen.append(line)
        expected[doc_id] = "\n".join(retained_lines)
    df = table(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in documents.items()]
    )
    assert {
        row.doc_id: row.text
        for row in dedup_lines(df, max_edits, min_chars=10).collect()
    } == expected


def generate_templated_line(rng):
    return f"This entry of the catalogue was last changed in revision {rng.getrandbits(48):012x} by é{rng.randrange(10)}"


def test_templated_lines_are_rebucketed_without_missing_near_duplicates(
    spark, small_blocks, monkeypatch
):
    def verified_spy(texts, max_edits, assignments_df):
        assignment_counts.append(
            assignments_df.selectExpr("sum(seat.n_partners)").first()[0]
        )
        return _verified(texts, max_edits, assignments_df)

    rng, assignment_counts = random.Random(1), []
    monkeypatch.setattr("slopewise.llm.tiles.CROWD_BLOCKS", 8)
    monkeypatch.setattr("slopewise.llm.lines._verified", verified_spy)
    originals = [generate_templated_line(rng) for _ in range(1500)]
    variants = [
        line[:pos] + add_typos(line[pos:], 1 + pos % 3, rng)
        for pos in range(72)
        for line in originals[pos::500]
    ]
    sources = [line for pos in range(72) for line in originals[pos::500]]
    result = collect_by_id(dedup_lines(table(spark, enumerate(originals + variants))))
    expected = [
        line * (edit_distance(line.strip(), source) > 2)
        for line, source in zip(variants, sources)
    ]
    assert [
        result[doc_id].text for doc_id in range(len(result))
    ] == originals + expected
    # Without re-segmentation, every line would be replicated to over 400 tiles.
    assert sum(assignment_counts) < 10 * len(result)


def test_segment_boundaries_split_variable_region_and_skip_near_duplicates():
    rng = random.Random(2)
    start, *inner, end = _choose_segment_boundaries(
        [generate_templated_line(rng) for _ in range(200)] + ["a stranger"], 3
    )
    assert (start, end) == (0, 75) and 57 < inner[0] < inner[1] < 69
    line = generate_sentence(20, 1)
    assert (
        _choose_segment_boundaries(
            [f"{line[:pos]}#{line[pos + 1 :]}" for pos in range(len(line))], 3
        )
        is None
    )
    assert _choose_segment_boundaries([line], 3) is None


def test_edge_case_rows(spark):
    long_line = generate_sentence(20_000, 1)
    texts = [
        None,
        "",
        "\n \n",
        "cat\n\ncat\r\ncar",
        f" cat\n{long_line}\n",
        f"x{long_line[:-1]}\nend",
        f"xyz{long_line}",
    ]
    df = table(spark, [*enumerate(texts), (3, texts[3]), (None, "end")])
    result = collect_by_id(dedup_lines(df))
    assert [result[doc_id][1:5] for doc_id in range(7)] == [
        (None, 0, 0, []),
        ("", 0, 0, []),
        ("\n \n", 0, 0, []),
        ("cat\n\ncar", 1, 0, [2]),
        (f"{long_line}\n", 1, 0, [0]),
        ("end", 0, 1, [0]),
        (texts[6], 0, 0, []),
    ]
    assert len(result) == 7
    assert result[5].document.asDict() == df.where("doc_id = 5").first().asDict() | {
        "text": "end"
    }


def test_task_retries_do_not_change_result(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost before finishing")

    df = table(
        spark,
        [
            (
                doc_id,
                f"{generate_sentence(9, doc_id)}\n{generate_sentence(9, 99)}{doc_id}",
            )
            for doc_id in range(20)
        ],
    )
    df = df.select("doc_id", "text")
    result = collect_by_id(dedup_lines(df.mapInArrow(fail_first_attempt, df.schema)))
    assert [result[doc_id].removed_lines for doc_id in range(20)] == [[]] + [[1]] * 19


def test_empty_input(spark):
    assert dedup_lines(table(spark, [])).count() == 0
