"""Limit the size of the Arrow batches that Spark sends to Python, regardless of row size."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BATCH_BYTES = 1 << 22
"""Approximate maximum batch size. Spark's default of 10,000 rows can cover an entire partition of packed rows."""


class _BatchLimitRegistry:
    """Tracks the sessions that have the batch limit applied, with one entry per active context."""

    def __init__(self) -> None:
        self.lock = threading.Lock()
        self.sessions: list[SparkSession] = []

    def __reduce__(self) -> tuple:
        """Pickle as an empty registry: task closures may capture it, but locks and sessions are not serializable."""
        return type(self), ()


_batch_limit_registry = _BatchLimitRegistry()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``BATCH_BYTES``, unless the session already has its own limit.

    Contexts may overlap, including across threads; the last one to exit unsets the limit.
    """
    with _batch_limit_registry.lock:
        manages_limit = (
            spark in _batch_limit_registry.sessions
            or spark.conf.get(BATCH_LIMIT_CONF, None) is None
        )
        if manages_limit:
            spark.conf.set(BATCH_LIMIT_CONF, str(BATCH_BYTES))
            _batch_limit_registry.sessions.append(spark)
    try:
        yield
    finally:
        if manages_limit:
            with _batch_limit_registry.lock:
                _batch_limit_registry.sessions.remove(spark)
                if spark not in _batch_limit_registry.sessions:
                    spark.conf.unset(BATCH_LIMIT_CONF)
