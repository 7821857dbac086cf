"""Predefined jobs that apply each operator to a full table from ``slopewise.llm.corpus``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slopewise.llm import (
    bpe,
    jaccard,
    licenses,
    lines,
    mixing,
    quality,
    search,
    substrings,
    urls,
)
from slopewise.llm.corpus import read_corpus, read_documents
from slopewise.sinks import OutputFolder

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

SOURCE_WEIGHTS = (5, 2, 1)
"""Mixing weights, assigned cyclically to the sources in order."""


def default_tokenizer() -> str:
    """Return the path of the word-level tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    return jaccard.jaccard_components(
        read_documents(spark, data_dir), shingle_words=4, percent=85
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate passages from the documents, keeping the first occurrence."""
    return substrings.dedup_substrings(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "vector", search.quantized("embedding")
    )
    return search.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix with a budget of 1.5 times the corpus word count and at most two copies per document."""
    documents = read_documents(spark, data_dir)
    return mixing.plan_mix(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        budget=1.5,
        max_copies=2,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    return urls.judge_urls(
        read_corpus(spark, data_dir, "pages"), urls.url_rules(spark, URL_RULES)
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the standard quality policy to each document, and write the ``ledger`` and ``ablations`` tables."""
    folder = OutputFolder(spark, output)
    folder.table("ledger").replace(
        quality.quality_ledger(read_documents(spark, data_dir))
    )
    metrics = folder.table("ledger").read()
    folder.table("ablations").replace(quality.ablations(metrics))
    results = quality.apply_policy(
        metrics.withColumn("base_failed", ~quality.BASE.passes())
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    documents = read_documents(spark, data_dir)
    return bpe.encode(
        documents, tokenizer_file or default_tokenizer(), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within an edit distance of two of an earlier line from each document."""
    return lines.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("document")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM lowered
), words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER d, lead(word, 2) OVER d, lead(word, 3) OVER d) AS run
    FROM words WINDOW d AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.run = b.run AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

URL_VERDICTS_SQL = f"""
WITH rules(rule, verdict) AS (VALUES {", ".join(map(str, URL_RULES.items()))}), urls AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path, translate(
        coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host FROM pages
)
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule,
    coalesce(arg_max(verdict, length(rule)), 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, rule[strpos(rule, '/'):])
GROUP BY page_id, host, path
"""

BASE_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS run
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split) QUALIFY place >= 8
), repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS n_covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(back)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
"""Reference query for the leading columns of ``quality_verdicts``."""
