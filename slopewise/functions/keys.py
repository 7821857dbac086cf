"""Deterministic grouping keys that depend only on row values, not on physical partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from slopewise.functions.expressions import as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def modulo_block(key: Column | str, n_blocks: int) -> Column:
    """Return the zero-based block id of an integer key: its non-negative remainder modulo ``n_blocks``."""
    return pmod(key, n_blocks).cast("int")


def hash_block(*key: Column | str, n_blocks: int) -> Column:
    """Hash any number of key columns of any type to a zero-based block id."""
    return modulo_block(xxhash64(*key), n_blocks)


def range_block(key: Column | str, span: int) -> Column:
    """Floor-divide an integer key by ``span``. The result is exact for all 64-bit keys."""
    key = as_column(key)
    return call_function("div", key, lit(span)) - (key % span < 0).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        range_block(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, MICROS_PER_HOUR))
