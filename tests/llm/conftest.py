"""Fixtures that force small test tables to be partitioned like large ones."""

from collections.abc import Iterator

import pytest

from slopewise.llm import search, tiles
from tests.helpers import session_settings


@pytest.fixture
def small_blocks(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(tiles, "MOST_BLOCK_ROWS", 7)
    monkeypatch.setattr(tiles, "CROWD_BLOCKS", 1)
    monkeypatch.setattr(search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
