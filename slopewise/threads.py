"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run ``funcs`` in parallel threads to make use of idle cores, and return their results in order.

    Their Spark jobs inherit the caller's job group and scheduler pool. The first failure in argument
    order is raised after all functions have finished.
    """
    if len(funcs) <= 1:
        return [func() for func in funcs]
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]
