"""Tests for URL filtering against a brute-force match of every rule on every URL."""

import random
import re

import pytest

from slopewise.llm.urls import judge_urls, url_rules
from tests.helpers import assert_table
from tests.llm.helpers import table

PAGE_SCHEMA = "page_id long, url string"
SCHEMA = "page_id long, host string, path string, rule string, verdict string"


def matches_rule(rule, host, path):
    host_pattern, slash, path_pattern = (
        ".*".join(map(re.escape, part.split("*"))) for part in rule.partition("/")
    )
    return re.fullmatch(rf"(.*\.)?{host_pattern.lower()}", host) and re.match(
        slash + path_pattern, path
    )


def test_indexed_rule_matching_agrees_with_brute_force(spark, small_blocks):
    rng = random.Random(0)
    labels = ["a", "ab", "B", "a-b", "org", "é", "(x"]

    def generate_address(extra_labels):
        host, *path = (
            ".".join(rng.choices(labels + extra_labels, k=rng.randint(1, 2)))
            for _ in range(rng.randint(1, 3))
        )
        return "/".join([host, *path])

    rules = {
        generate_address(["*", "a*", ""]): rng.choice(["allow", "block"])
        for _ in range(120)
    }
    pages = [(page_id, f"https://{generate_address([])}") for page_id in range(500)]
    expected = []
    for page_id, url in pages:
        host, slash, rest = url.removeprefix("https://").partition("/")
        matching_rules = [
            rule for rule in rules if matches_rule(rule, host.lower(), slash + rest)
        ]
        best_match = min(
            matching_rules,
            key=lambda rule: (-len(rule), rules[rule] == "allow", rule),
            default=None,
        )
        expected.append(
            (
                page_id,
                host.lower(),
                slash + rest,
                best_match,
                rules.get(best_match, "block"),
            )
        )
    assert len({row[3] for row in expected}) > 30
    assert_table(
        judge_urls(
            table(spark, pages, PAGE_SCHEMA), url_rules(spark, rules), default="block"
        ),
        SCHEMA,
        expected,
    )


def test_edge_case_rows(spark):
    rules_df = url_rules(spark, {"org/": "allow", "example.org/en/1": "block"})
    long_path = "/en/1" + "/x" * 100_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.org/en/1", "", "", None, "allow"),
        (3, "", "", "", None, "allow"),
        (
            4,
            "HTTP://WWW.Example.ORG/en/12?a=://b#c",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (5, "x://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
        (6, "x://example.org?/en/1", "example.org", "", None, "allow"),
        (7, "x://É.example.org:80/EN/1", "É.example.org:80", "/EN/1", None, "allow"),
        (
            8,
            "x://a.net/.example.org/en/1",
            "a.net",
            "/.example.org/en/1",
            None,
            "allow",
        ),
        (
            9,
            f"://a\n.example.org{long_path}",
            "a\n.example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        (None, "x://org/", "org", "/", "org/", "allow"),
        (None, "x://org/", "org", "/", "org/", "allow"),
    ]
    result = judge_urls(
        table(spark, [case[:2] for case in cases], PAGE_SCHEMA), rules_df
    )
    assert_table(result, SCHEMA, [(case[0], *case[2:]) for case in cases])


def test_empty_pages_or_rules(spark):
    assert_table(
        judge_urls(table(spark, [], PAGE_SCHEMA), url_rules(spark, {"org": "block"})),
        SCHEMA,
        [],
    )
    single_page_df = table(spark, [(1, "x://a.org/")], PAGE_SCHEMA)
    assert_table(
        judge_urls(single_page_df, url_rules(spark, {})),
        SCHEMA,
        [(1, "a.org", "/", None, "allow")],
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        judge_urls(table(spark, [], PAGE_SCHEMA), url_rules(spark, {"org": "maybe"}))
