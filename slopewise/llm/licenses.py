"""License detection by matching digests of canonicalized text, implemented entirely in Spark SQL.

Copies of a license vary in case, whitespace, punctuation, comment markers, list numbering, copyright
lines and a few spellings. Canonicalization removes these differences, so a hash join on the digest
finds matches regardless of catalog size. Matching is exact: changing a single word prevents a match.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from slopewise.llm import license_texts
from slopewise.llm.corpus import let, deduplicate_by_id
from slopewise.llm.steps import materialize
from slopewise.plans.joins import lookup_join

SCOPES = ("document", "paragraph", "line")

LINE_START_PATTERN = r"\n[^\p{L}\p{N}\n(©]*+"
COPYRIGHT_PATTERN = r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4}).{0,200}?(?=all rights reserved|\n)"
LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)]\h"
VERSION_MARKER_PATTERN = r"v(?<!\p{L}v)(?:ersion|\.)?\s*(?=\d)|\.(?<=\d\.)0(?!\d)"
"""Matches the prefixes and suffixes stripped to normalize ``version 2.0`` and ``v2`` to ``2``."""

ALL_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one row per document with ``doc_id``, sorted ``licenses``, and the matched ``scope`` and ``digests``.

    Each paragraph and line is looked up in addition to the full text, because notices are usually
    embedded in other content. A document-level match takes precedence over paragraph and line matches.
    ``scope`` is the widest scope that matched. ``catalog`` has ``license`` and ``digest`` columns and
    defaults to ``built_in_catalog``. A digest listed under multiple licenses matches all of them.

    Unmatched documents, including null or empty ones, get empty arrays and a null scope. Long texts
    are not truncated. Documents are deduplicated with ``deduplicate_by_id``, other columns are
    ignored, and empty input produces empty output.
    """
    entries = built_in_catalog(documents.sparkSession) if catalog is None else catalog
    licenses_by_digest = materialize(
        entries.groupBy("digest").agg(collect_set("license").alias("licenses"))
    )
    licenses_by_digest = licenses_by_digest.where(
        "digest IS NOT NULL AND size(licenses) > 0"
    )
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    digests = texts.select(
        "doc_id", inline(let(_canonicalize_lines(col("text")), _digests_by_scope))
    )
    matches = lookup_join(
        digests,
        licenses_by_digest,
        ["digest"],
        "inner",
        licenses_by_digest.count(),
        entry_size=16,
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        expr("min(level) AS widest"),
        expr("collect_set(struct(level, digest, licenses)) AS found"),
    )
    matches_sql = "filter(found, one -> widest > 0 OR one.level = 0)"
    return texts.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        expr(
            f"nvl(sort_array(array_distinct(flatten({matches_sql}.licenses))), array()) AS licenses"
        ),
        get(lit(list(SCOPES)), "widest").alias("scope"),
        expr(
            f"nvl(sort_array(array_distinct({matches_sql}.digest)), array()) AS digests"
        ),
    )


def build_catalog(texts: DataFrame) -> DataFrame:
    """Build a digest catalog from a DataFrame with ``license`` and ``text`` columns."""
    return texts.select(
        "license", _compute_digest(_canonicalize_lines(col("text"))).alias("digest")
    )


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog from ``built_in_texts`` and the precomputed digests of long licenses."""
    digests = create_map(
        *(lit(part) for entry in license_texts.DIGESTS.items() for part in entry)
    )
    return build_catalog(built_in_texts(spark)).union(
        spark.range(0, 1, numPartitions=1).select(explode(digests))
    )


def built_in_texts(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` rows for short licenses, file headers and one-sentence notices.

    Licenses and headers are included both with and without a title.
    """
    prefixes = map(
        " ".join,
        product(license_texts.SUBJECTS, license_texts.VERBS, license_texts.ARTICLES),
    )
    licenses = [
        struct(
            lit(spdx_id).alias("license"),
            lit([spdx_id, *license_texts.NAMES.get(spdx_id, ())]).alias("names"),
            lit(license_texts.TEXTS.get(spdx_id)).cast("string").alias("body"),
        )
        for spdx_id in license_texts.NAMES | license_texts.TEXTS
    ]
    license_names = spark.range(0, 1, numPartitions=1).select(inline(array(*licenses)))
    license_names = license_names.withColumn("name", explode("names"))
    bodies = expr(
        r"array(body, concat(name, '\n', body), concat('The ', name, '\n', body))"
    )
    notices = transform(
        lit([*prefixes, "SPDX-License-Identifier:"]),
        lambda prefix: concat_ws(" ", prefix, "name"),
    )
    return license_names.select(
        "license", explode(concat(bodies, notices)).alias("text")
    )


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory with one ``<identifier>.txt`` file per license, as in the SPDX list."""
    spdx_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    return build_catalog(
        spark.read.text(directory, wholetext=True).select(
            spdx_id, col("value").alias("text")
        )
    )


def _canonicalize_lines(text: Column) -> Column:
    """Reduce text to lowercase letters, digits, ampersands and newlines.

    Copyright statements, list numbers and version markers are removed.
    """
    lines = lower(concat(lit("\n"), replace(text, lit("\r"), lit("")), lit("\n")))
    lines = regexp_replace(
        lines,
        f"{LINE_START_PATTERN}(?:{COPYRIGHT_PATTERN}|{LIST_NUMBER_PATTERN})",
        "\n",
    )
    return regexp_replace(
        regexp_replace(lines, VERSION_MARKER_PATTERN, ""), r"[^\p{L}\p{N}&\n]+", ""
    )


def _digests_by_scope(lines: Column) -> Column:
    """Return the ``digest`` and ``level`` (an index into ``SCOPES``) of the full text and each paragraph and line."""

    def hash_parts(parts: Column, scope: str) -> Column:
        level = lit(SCOPES.index(scope)).alias("level")
        return transform(
            parts, lambda part: struct(level, _compute_digest(part).alias("digest"))
        )

    def hash_all_scopes(text: Column) -> Column:
        paragraphs = F.filter(
            split(text, "\n\n+"), lambda part: part.contains("\n") & (part != text)
        )
        parts_by_scope = {
            "document": array(text),
            "paragraph": paragraphs,
            "line": split(text, "\n"),
        }
        digests = concat(
            *(hash_parts(parts_by_scope[scope], scope) for scope in SCOPES)
        )
        return F.filter(digests, lambda entry: entry["digest"].isNotNull())

    return let(btrim(lines, lit("\n")), hash_all_scopes)


def _compute_digest(lines: Column) -> Column:
    """Concatenate canonical lines, normalize spelling and return the SHA-256 digest, or null for empty text.

    "All rights reserved" is kept only when it is the entire text. Alongside a license it is part of
    the copyright line, so it is removed.
    """

    def normalize_spelling(text: Column) -> Column:
        normalized = replace(text, lit(ALL_RIGHTS_RESERVED_TEXT), lit(""))
        for variant, canonical in license_texts.EQUIVALENT_SPELLINGS.items():
            normalized = replace(normalized, lit(variant), lit(canonical))
        return when(text == ALL_RIGHTS_RESERVED_TEXT, text).when(text != "", normalized)

    return sha2(let(replace(lines, lit("\n"), lit("")), normalize_spelling), 256)
