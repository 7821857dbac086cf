"""Random datasets of any size for both the Spark and reference implementations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from slopewise import Examples, from_pairs
from slopewise.frames import create_local_df
from tests.by_hand import Example


def random_examples(
    spark: SparkSession, n_rows: int, width: int
) -> tuple[Examples, list[Example]]:
    """Generate examples with sequential keys from 0, correlated features and noisy linear labels."""
    rng = np.random.default_rng([n_rows, width])
    features = rng.normal(0.5, 1, size=(n_rows, width))
    labels = features @ rng.normal(size=width) + rng.normal(size=n_rows)
    rows = list(zip(range(n_rows), features.tolist(), labels.tolist()))
    df = create_local_df(spark, rows, "id bigint, features array<double>, label double")
    return from_pairs(df, width, key="id"), [Example(*row, {}) for row in rows]
