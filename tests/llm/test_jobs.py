"""Tests for the built-in jobs and the corpus pipeline on the sample tables."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slopewise import OutputFolder
from slopewise.cli import main
from slopewise.llm import jobs
from slopewise.llm.corpus import SCHEMAS, read_corpus
from tests.helpers import assert_rows
from tests.llm.helpers import (
    collect_by_id,
    generate_words,
    generate_sentence,
    table,
    extract_words,
)


@pytest.fixture
def texts(spark, sample_dir):
    return dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_components, jobs.NEAR_DUPLICATE_COMPONENTS_SQL),
        (jobs.nearest_embeddings, jobs.NEAREST_EMBEDDINGS_SQL),
        (jobs.url_verdicts, jobs.URL_VERDICTS_SQL),
        (jobs.quality_verdicts, jobs.BASE_MEASURES_SQL),
    ],
    ids=["components", "embeddings", "urls", "quality"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_rows(
            job(spark, sample_dir).select(expected.columns), expected.fetchall()
        )


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    assert (
        main(
            ["url_verdicts", sample_dir, "--result", str(tmp_path / "verdicts")],
            modules=[jobs],
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "verdicts")).count()
        == read_corpus(spark, sample_dir, "pages").count()
    )


def test_verdicts_match_quality_labels(spark, sample_dir, tmp_path):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir, tmp_path)
    labelled_rows = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    )
    assert (
        OutputFolder(spark, tmp_path)
        .table("ablations")
        .read()
        .where("n_decided > 0")
        .count()
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert_rows(jobs.token_digests(spark, sample_dir), expected)


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir):
    aggregations = [
        "max(target) AS target",
        "sum(taken) AS taken",
        "max(size) AS largest",
    ]
    plan = jobs.source_mix(spark, sample_dir)
    sources = spark.sql(
        f"SELECT {', '.join(aggregations)} FROM {{plan}} GROUP BY source", plan=plan
    ).collect()
    assert all(
        abs(source.taken - source.target) <= source.largest / 2 for source in sources
    )


def test_detects_license_mentions(spark, sample_dir, texts):
    for doc_id, row in collect_by_id(jobs.document_licenses(spark, sample_dir)).items():
        assert ("MIT" in row.licenses) == (
            "Released under the MIT License." in texts[doc_id].split("\n")
        )


def test_passage_dedup_preserves_vocabulary(spark, sample_dir, texts):
    result = collect_by_id(jobs.without_repeated_passages(spark, sample_dir))
    assert result.keys() == texts.keys() and any(
        row.removed_words for row in result.values()
    )
    assert {w for row in result.values() for w in extract_words(row.text)} == {
        w for t in texts.values() for w in extract_words(t)
    }


def test_line_dedup_removes_all_duplicate_lines(spark, sample_dir, texts):
    result = collect_by_id(jobs.without_repeated_lines(spark, sample_dir))
    assert result.keys() == texts.keys()
    assert (
        max(
            Counter(
                line for row in result.values() for line in row.text.split("\n") if line
            ).values()
        )
        == 1
    )


def test_pipeline_writes_intermediate_tables(spark, sample_dir, tmp_path):
    encoded = corpus_pipeline.run(spark, sample_dir, tmp_path).collect()
    stage_dfs = [
        OutputFolder(spark, tmp_path).table(name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_corpus(spark, sample_dir, "documents").dtypes
        for df in stage_dfs
    )
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in stage_dfs[-1].collect()
    ]
    assert sorted(row[:2] for row in encoded) == sorted(expected)


def test_each_stage_transforms_input_and_handles_edge_case_rows(spark, tmp_path):
    words = generate_words(200, 1)
    footer = generate_sentence(8, 2)
    base_text = f"{' '.join(words)}\n{footer}"
    long_text = generate_sentence(30_000, 3)
    texts = [
        base_text,
        base_text,
        " ".join(words[:-2]),
        f"{long_text}\n{footer}!",
        None,
        "",
        "too short",
    ]
    rows = [
        (*row, None, None, None)
        for row in [*enumerate(texts), (0, base_text), (None, generate_sentence(40, 4))]
    ]
    docs_df, id_counts = table(spark, rows, SCHEMAS["documents"]), []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, "").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert id_counts[:3] == [
        Counter([0, 0, 1, 2, 3, None]),
        Counter([0, 2, 3]),
        Counter([0, 3]),
    ]
    assert (
        id_counts[3] == id_counts[4]
        and id_counts[3].keys() == {0, 3}
        and max(id_counts[3].values()) == 2
    )
    cleaned = collect_by_id(spark.read.parquet(str(tmp_path / "line_dedup")))[3]
    assert (cleaned.text, cleaned.n_chars) == (long_text, len(long_text))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, name, stage):
    assert stage(spark, table(spark, [], SCHEMAS["documents"]), "").count() == 0
