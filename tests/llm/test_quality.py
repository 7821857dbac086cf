"""Tests for quality metrics, filtering policies and rule ablations."""

import random
from collections import Counter

import pytest

from slopewise.llm.quality import (
    BASE,
    RULE_BITS,
    STANDARD,
    STRICT,
    Policy,
    ablations,
    apply_policy,
    keep_passing,
)
from slopewise.llm.quality import quality_ledger as ledger_of
from tests.helpers import assert_rows
from tests.llm.helpers import (
    collect_by_id,
    get_executed_plan,
    generate_words,
    generate_sentence,
    table,
    extract_words,
)

CLEAN_TEXT = generate_sentence(80, 0)

# Synthetic texts that each fail exactly one rule of the standard policy.
LOW_QUALITY_TEXTS = {
    "few_words": generate_sentence(19, 1),
    "repeated_windows": " ".join(generate_words(30, 2) * 2) + ".",
    "odd_word_length": " ".join(word * 5 for word in generate_words(60, 3)) + ".",
    "many_symbols": " | ".join(generate_words(60, 4)) + ".",
    "few_letters": " ".join(map(str, range(1000, 1060))) + ".",
    "mostly_capitals": CLEAN_TEXT.upper(),
    "mostly_repeated_lines": CLEAN_TEXT + "\nmore." * 5,
}


def reference_quality_metrics(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "a ", "b\n", "😀\t", "#\xa0< ", "\r\n", "\x1c"]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(150)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 7,
        "a " * 8,
        "a " * 9,
        " ".join(generate_words(40_000, 1) + generate_words(9_000, 1)),
    ]
    rows = [*enumerate(texts), (None, "x"), (3, texts[3])]
    metrics_df = ledger_of(table(spark, rows))
    assert_rows(
        metrics_df.select(metrics_df.columns[:6]),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_flags_its_violation_and_boundary_values_pass(spark):
    boundary_text = " ".join(
        generate_words(15, 1) + generate_words(70, 2) + generate_words(15, 1)
    )
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        generate_sentence(20, 5),
        boundary_text,
    ]
    result = collect_by_id(apply_policy(ledger_of(table(spark, enumerate(texts)))))
    expected = [(False, [rule], "standard-1") for rule in LOW_QUALITY_TEXTS] + [
        (True, [], "standard-1")
    ] * 3
    assert [result[doc_id][-3:] for doc_id in range(len(texts))] == expected


def test_policies_return_full_rows_and_parse_each_text_once(spark):
    df = table(
        spark,
        enumerate([CLEAN_TEXT, generate_sentence(30, 1), CLEAN_TEXT.upper(), None]),
    )
    for policy, expected_ids in ((BASE, [0, 1, 2]), (STANDARD, [0, 1]), (STRICT, [0])):
        passing_df = keep_passing(df, policy)
        assert sorted(passing_df.collect()) == sorted(
            df.where(df.doc_id.isin(expected_ids)).collect()
        )
    assert get_executed_plan(keep_passing(df)).count("regexp_extract_all") == 1


def test_ablations_match_toggling_each_rule(spark):
    metrics_df = ledger_of(
        table(
            spark,
            enumerate(
                [
                    *LOW_QUALITY_TEXTS.values(),
                    CLEAN_TEXT,
                    "AB CD",
                    None,
                    generate_sentence(30, 1),
                ]
            ),
        )
    )
    rows = metrics_df.collect()
    for rule, ablation in collect_by_id(ablations(metrics_df)).items():
        bit = RULE_BITS[rule]
        changed = [
            row
            for row in rows
            if (not row[-1] & STANDARD.mask) != (not row[-1] & (STANDARD.mask ^ bit))
        ]
        assert ablation.n_failed == sum(bool(row.failure_bits & bit) for row in rows)
        assert (ablation.n_decided, ablation.decided_words) == (
            len(changed),
            sum(row.n_words for row in changed),
        )
        assert rule != "few_words" or ablation.implied_bits == RULE_BITS["brief"]


def test_empty_input(spark):
    metrics_df = ledger_of(table(spark, []))
    assert apply_policy(metrics_df).count() == ablations(metrics_df).count() == 0


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="no rule named dull"):
        Policy("mine", ("dull",))
