"""Convert raw documents to token ids: quality filtering, line dedup, near-duplicate removal, mixing and encoding.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or call ``run``. Each stage is
written to Parquet and read back, so its output can be inspected and is never recomputed.

All stages process texts without truncation and return an empty DataFrame for empty input. All but the
last pass extra columns through, regardless of their names or null values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from slopewise.cli import SESSION_DEFAULTS
from slopewise.llm import bpe, jaccard, lines, mixing, quality
from slopewise.llm.corpus import WORD_PATTERN, read_documents
from slopewise.llm.jobs import SOURCE_WEIGHTS, default_tokenizer
from slopewise.sinks import OutputFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the default quality policy, including null and empty texts.

    Rows are evaluated independently, so null and duplicate ids pass through. Thresholds are inclusive.
    """
    return quality.keep_passing(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 2, drop documents that lose all words, and recompute ``n_chars``.

    The first occurrence of a line, by document id, is kept. Null and empty texts are unchanged. Rows
    with a null id are dropped, and one row is kept per id.
    """
    deduped_df = lines.dedup_lines(docs)
    retained_df = deduped_df.where(
        (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    ).select("document.*")
    return retained_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard similarity >= 80% on five-word shingles).

    Texts that are null or have no words are kept ungrouped. Rows with a null id are dropped, and one row is kept per id.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning zero, one or two copies of each under the same id.

    A null source sorts last, and ties are broken by the smaller id. Rows with a null id, null text or
    no words are dropped, and rows with the same id count as one document.
    """
    return mixing.mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=1.5,
        max_copies=2,
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row, regardless of id. Null or empty text has no tokens."""
    return bpe.encode(docs, default_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is saved under the stage name in ``output``, which defaults to a new directory
    inside ``spark.checkpoint.dir``.
    """
    folder = OutputFolder(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        folder.table(name).replace(stage(spark, docs, sf_dir))
        docs = folder.table(name).read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder for the table of each stage")
    options = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    run(spark, options.data_dir, options.output).selectExpr(
        "count(*) AS n_rows", "sum(n_tokens) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
