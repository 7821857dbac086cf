"""Synthetic text and small DataFrames for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from slopewise.frames import create_local_df
from slopewise.llm.corpus import WORD_PATTERN

CLASHING_COLUMNS = (
    "row id count size place form node digest key token copies removed n_words failure_bits "
    "origin merit page host rule cell stretch whole ids document a.b"
).split()
"""Column names that the operators use internally."""


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def generate_sentence(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed)) + "."


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
