"""URL filtering with allow and block patterns, each indexed by its rarest literal token.

A URL can match a rule only if it contains all of the rule's complete literal tokens. Its tokens are looked
up in an inverted index to find a few candidate rules, and only their regexes are evaluated. Cost scales with
the number of candidates rather than the number of rules. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    translate,
    when,
)

from slopewise.llm.steps import materialize
from slopewise.plans.joins import lookup_join

VERDICTS = ("allow", "block")

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"
WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){TOKEN_PATTERN}(?=[^A-Za-z0-9*])"
"""Matches rule tokens that a matching URL cannot extend: those not adjacent to a wildcard or the end of the rule."""

CATCH_ALL_TOKEN = ""
"""Sentinel token added to every URL, used to index rules that have no complete literal token."""


def url_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a rules DataFrame from a small ``{rule: verdict}`` mapping. Load large lists as a table of both columns."""
    rule_map = create_map(
        *(lit(text) for pair in verdicts.items() for text in pair)
    ).cast("map<string, string>")
    return spark.range(0, 1, numPartitions=1).select(
        explode(rule_map).alias("rule", "verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return ``page_id``, the URL's ``host`` and ``path``, and the matching ``rule`` and ``verdict`` for every page.

    A rule is a host plus a path prefix, such as ``example.org/en/``; ``*`` is a wildcard within either
    part. It matches that host and its subdomains, ignoring ASCII case in the host. The longest matching
    rule takes precedence, with ties broken by ``block`` over ``allow`` and then by code point order.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://``, and the path ends before ``?`` or ``#``. Both are empty if the URL
    is null or lacks ``://``. Long URLs are not truncated. Null and duplicate ids are passed through, other
    columns are ignored, and empty input produces an empty result. Rules with a null ``rule`` or ``verdict``
    are skipped, and a verdict other than ``allow`` or ``block`` raises ValueError.
    """
    compiled = materialize(_compile_rules(rules))
    rule_tokens = compiled.select("*", explode("tokens").alias("token")).drop("tokens")
    n_entries, max_regex_bytes, n_invalid = rule_tokens.select(
        count("*"),
        F.max(octet_length("regex")),
        count_if(~col("verdict").isin(*VERDICTS)),
    ).first()
    if n_invalid or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    join_on_token = partial(
        lookup_join,
        on=["token"],
        n_entries=n_entries,
        entry_size=(max_regex_bytes or 0) // 2,
    )

    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    # A struct join key still matches when the id is null, and avoids skew when many pages share a URL.
    urls = pages.select(
        struct("page_id", _ascii_lower(host).alias("host"), path.alias("path")).alias(
            "page"
        )
    )
    host_path = concat("page.host", "page.path")
    token_array = array_union(
        regexp_extract_all(host_path, lit(TOKEN_PATTERN), 0),
        array(lit(CATCH_ALL_TOKEN)),
    )
    url_tokens = urls.select("page", explode(token_array).alias("token"))

    frequencies = (
        join_on_token(
            url_tokens, rule_tokens.select("token").distinct(), how="left_semi"
        )
        .groupBy("token")
        .count()
    )
    rule_index = materialize(
        rule_tokens.join(materialize(frequencies), "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(expr("min(struct(nvl(count, 0), token)).token AS token"))
    )
    precedence = struct(-length("rule"), col("verdict") == "allow", "rule", "verdict")
    best_matches = (
        join_on_token(url_tokens, rule_index, how="inner")
        .where(regexp_like(host_path, "regex"))
        .groupBy("page")
        .agg(F.min(precedence).alias("winner"))
    )
    return urls.join(materialize(best_matches), "page", "left").select(
        "page.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's ``regex``, which matches a host followed by a path, and its candidate index ``tokens``."""
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    normalized_rule = concat(host, when(path == "", "/").otherwise(path))
    literals = array_distinct(
        regexp_extract_all(normalized_rule, lit(WHOLE_TOKEN_PATTERN), 0)
    )
    tokens = when(size(literals) > 0, literals).otherwise(array(lit(CATCH_ALL_TOKEN)))
    return (
        rules.select("rule", "verdict")
        .dropna()
        .select("*", regex.alias("regex"), tokens.alias("tokens"))
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        lit("*"),
        lit(wildcard_regex),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
