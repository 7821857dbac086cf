"""Corpus table schemas and readers, plus shared word-splitting and deduplication helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    transform,
)

from slopewise import files
from slopewise.llm.steps import materialize
from slopewise.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a run of characters other than ASCII whitespace, consistent with ``bytes.split``."""

WHITESPACE = " \t\n\v\f\r"

MIN_SPLIT_BYTES = 4 << 20
"""Spark's default minimum file split size."""

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. Text processing is CPU-heavy, so small inputs are repartitioned across all cores."""
    documents = read_corpus(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size(spark, table_path(data_dir, "documents")) < n_cores * MIN_SPLIT_BYTES
    )
    return documents.repartition(n_cores) if is_small else documents


def split_words(text: Column) -> Column:
    """Split ``text`` into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate ``df`` on ``key``, as required by operators that compare rows with each other.

    Rows with a null key are dropped because results could not reference them. Among duplicates, the
    row whose JSON serialization sorts last is kept. If keys are already unique, only the key column
    is shuffled.
    """
    non_null_df = df.where(col(key).isNotNull())
    if non_null_df.groupBy(col(key).alias("id")).count().where("count > 1").isEmpty():
        return non_null_df
    serialized_df = non_null_df.select(
        col(key).alias("id"), struct("*").alias("row")
    ).withColumn("form", to_json("row"))
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(desc("form")))
    return materialize(
        serialized_df.withColumn("place", row_number).where("place = 1").select("row.*")
    )
