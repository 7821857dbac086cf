"""Rule-based quality filtering that scans each text once and records rule failures as a bitmask.

The ledger table holds each document's metrics and one failure bit per rule. A policy is a mask over those
bits, so changing policies or ablating a rule does not rescan the text. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slopewise.llm.corpus import WORD_PATTERN, let, split_words

WINDOW_WORDS = 8

RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "brief": "n_words < 50",
    "unfinished_lines": "100 * n_sentence_lines < 12 * n_lines",
}
"""Failure condition per rule. Position determines the bit, so add new rules last to keep stored ledgers valid."""

RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass. The version is recorded with every result."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - RULES.keys()):
            raise ValueError(f"there is no rule named {', '.join(unknown)}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def passes(self) -> Column:
        """Return a predicate that is true for ledger rows passing all of the policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "mostly_capitals",
        "mostly_repeated_lines",
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, "some_repeated_lines", "brief", "unfinished_lines")
)


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for every row of ``documents``.

    ``word_chars``, ``n_letters``, ``n_capitals`` and ``n_symbols`` (any of ``#*$%&|<>``) count code
    points. ``n_lines`` counts lines containing a word, ``n_dup_lines`` those duplicating an earlier line,
    and ``n_sentence_lines`` those ending in terminal punctuation. ``n_repeat_words`` counts the words
    covered by 8-grams that occur more than once in the text, including their first occurrences.

    All metrics are zero for null or empty text, and long texts are not truncated. A metric exactly
    at a rule's threshold passes. Null and duplicate ids are passed through, other columns are ignored,
    and empty input produces an empty result.
    """
    return _evaluate_rules(documents, col("doc_id"))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the list of ``failed_rules`` and the ``policy`` version to the ledger."""
    failed = [
        when(col("failure_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    failed_rules = array_compact(array(*failed).cast("array<string>"))
    return ledger.withColumns(
        {
            "kept": policy.passes(),
            "failed_rules": failed_rules,
            "policy": lit(policy.version),
        }
    )


def keep_passing(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Filter ``documents`` by the policy without a shuffle, preserving all columns regardless of their names."""
    return (
        _evaluate_rules(documents, struct("*").alias("row"))
        .where(policy.passes())
        .select("row.*")
    )


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row of ablation statistics per rule, or no rows if the ledger is empty.

    ``n_failed`` counts the documents failing the rule. ``n_decided`` and ``decided_words`` count the
    documents and words gained by removing the rule or, if it is not ``in_policy``, lost by adding it.
    ``implied_bits`` marks the other rules that fail whenever this one does, which reveals redundant rules.
    """
    mask_counts = ledger.groupBy("failure_bits").agg(
        expr("count(*) AS n"), expr("sum(n_words) AS n_words")
    )
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    is_failure = "failure_bits & bit <> 0"
    is_only_failure = f"failure_bits & ({policy.mask} | bit) = bit"
    return (
        mask_counts.select("*", inline(rules))
        .groupBy("rule", "bit", expr(f"bit & {policy.mask} <> 0").alias("in_policy"))
        .agg(
            expr(f"sum(if({is_failure}, n, 0)) AS n_failed"),
            expr(f"sum(if({is_only_failure}, n, 0)) AS n_decided"),
            expr(f"sum(if({is_only_failure}, n_words, 0)) AS decided_words"),
            expr(
                f"nvl(bit_and(failure_bits) FILTER (WHERE {is_failure}) ^ bit, 0) AS implied_bits"
            ),
        )
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most characters are ASCII lowercase or whitespace. Strip them once rather than rescanning them for each count.
    remaining_chars = regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    metrics = let(
        struct(
            split_words(text).alias("words"),
            lines.alias("lines"),
            remaining_chars.alias("unusual"),
        ),
        _compute_metrics,
    )
    bits = " | ".join(
        f"if({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    # The generator blocks predicate pushdown, so the metrics are computed once however many rules use them.
    return documents.select(passthrough_col, inline(array(metrics))).selectExpr(
        "*", f"{bits} AS failure_bits"
    )


def _compute_metrics(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    remaining_chars = parts["unusual"]

    def count_chars(char_class: str) -> Column:
        return length(remaining_chars) - length(
            regexp_replace(remaining_chars, f"{char_class}+", "")
        )

    word_chars = length(concat_ws("", words))
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS, _count_repeated_ngram_words(words)
        ).otherwise(0),
        "n_letters": word_chars - count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_sentence_lines": size(F.filter(lines, _has_terminal_punctuation)),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _has_terminal_punctuation(line: Column) -> Column:
    return substring(rtrim(line, lit(" \t\r")), -1, 1).isin(*".!?\"'”»。！？")


def _build_ngrams(
    words: Column, combine: Callable[[Column, Column], Column], n: int = WINDOW_WORDS
) -> Column:
    """Build all word n-grams by applying ``combine`` to pairs of half-length n-grams. ``n`` must be a power of two."""
    if n == 1:
        return words

    def combine_halves(halves: Column) -> Column:
        ngram_count = size(halves) - n // 2
        return zip_with(
            F.slice(halves, 1, ngram_count),
            F.slice(halves, 1 + n // 2, ngram_count),
            combine,
        )

    return let(_build_ngrams(words, combine, n // 2), combine_halves)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    A cheap hash check rules out repeats in most texts. N-gram strings are built and sorted only for the rest.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS))
        )

    hashes = _build_ngrams(words, lambda left, right: xxhash64(left, right))
    all_unique = size(array_distinct(hashes)) > size(words) - WINDOW_WORDS
    ngrams = _build_ngrams(words, lambda left, right: concat(left, lit(" "), right))
    indexed = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("words"), start.alias("start"))
    )
    return when(all_unique, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
