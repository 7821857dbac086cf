"""Training examples: the valid rows of a table, with a feature vector, a label and a sort order."""

from __future__ import annotations

import operator
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType

from slopewise.errors import require_positive
from slopewise.functions import (
    all_finite,
    hash_block,
    is_finite,
    modulo_block,
    range_block,
)
from slopewise.sources.tables import with_file_positions

DEFAULT_BLOCKS = 10
EXAMPLE_COLUMNS = ("features", "label")
PAIR_SCHEMA = "features array<double>, label double"
OK = "ok"


@dataclass(frozen=True, eq=False)
class Screening:
    """An input DataFrame and its row-level validation checks.

    ``checks`` maps each rejection reason to the condition that a valid row must satisfy.
    If ``table`` is expensive to compute, ``raw`` is its source DataFrame, with the same row count.
    """

    table: DataFrame
    checks: Mapping[str, Column]
    raw: DataFrame | None = None
    _counting: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @property
    def n_input(self) -> int:
        """The input row count, cached after first use. Counting a Parquet table reads no columns."""
        with self._counting:
            return self._count

    @cached_property
    def _count(self) -> int:
        return (self.table if self.raw is None else self.raw).count()

    @property
    def is_usable(self) -> Column:
        """True for the rows that pass every check."""
        return reduce(operator.and_, self.checks.values()) if self.checks else lit(True)

    @property
    def status(self) -> Column:
        """The rejection reason of the first failed check, or ``'ok'``."""
        status = lit(OK)
        for reason, condition in reversed(self.checks.items()):
            status = when(condition, status).otherwise(reason)
        return status

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows, with their original columns and a ``status`` column."""
        return self.table.withColumn("status", self.status).where(col("status") != OK)


@dataclass(frozen=True, eq=False)
class Examples:
    """Validated rows, ready for training.

    ``rows`` has the input columns plus ``features`` (``width`` finite doubles), ``label`` (a finite
    double) and ``block_id``. Training processes rows by ascending ``key``, nulls last; rows with equal
    keys must be exact duplicates. Without a key, rows are processed in storage order.

    Block ids range from 0 to ``n_blocks - 1``, or are arbitrary integers if ``n_blocks`` is None.
    """

    rows: DataFrame
    width: int
    key: tuple[str, ...]
    screening: Screening
    n_blocks: int | None = 1
    in_files: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def rows_to_spread(self) -> DataFrame:
        """``rows`` with file positions added where available, for use in sorts and joins."""
        return with_file_positions(self.rows) if self.in_files else self.rows

    @property
    def blocks(self) -> range:
        """The ids of all blocks, including empty ones."""
        if self.n_blocks is None:
            raise ValueError(
                "this needs a fixed number of blocks; key ranges are for packing and averaging"
            )
        return range(self.n_blocks)

    def in_blocks(self, n_blocks: int = DEFAULT_BLOCKS) -> Examples:
        """Assign rows to a fixed number of blocks by key, or round-robin if there is no key."""
        require_positive("n_blocks", n_blocks)
        if self.key:
            return self.with_blocks(
                compute_block_id(self.rows, self.key, n_blocks), n_blocks
            )
        return self.with_blocks(
            modulo_block(monotonically_increasing_id(), n_blocks), n_blocks
        )

    def in_key_ranges(self, span: int) -> Examples:
        """Assign each range of ``span`` consecutive keys to a block, so the block count grows with the data."""
        require_positive("span", span)
        if not _is_integer_key(self.rows, self.key):
            raise ValueError("key ranges need a key that is one integer column")
        return self.with_blocks(coalesce(range_block(self.key[0], span), lit(0)), None)

    def with_blocks(self, block_id: Column, n_blocks: int | None) -> Examples:
        """Assign rows to blocks using a custom ``block_id`` expression."""
        return replace(
            self, rows=self.rows.withColumn("block_id", block_id), n_blocks=n_blocks
        )

    def ordered_by(self, *columns: str) -> Examples:
        """Order by ``columns``, with the existing key as tiebreaker. Block assignments are unchanged."""
        return replace(self, key=tuple(dict.fromkeys((*columns, *self.key))))

    def where(self, condition: Column | str) -> Examples:
        """Filter the examples by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, column: Column) -> Examples:
        """Return a copy with an extra column to group or order by."""
        return replace(self, rows=self.rows.withColumn(name, column))

    def from_files(self) -> Examples:
        """Mark the input as read directly from Parquet files; see ``with_file_positions``."""
        return replace(self, in_files=True)

    def with_rows(self, df: DataFrame) -> Examples:
        """Return a copy backed by a derived DataFrame, with the same width, key and blocks."""
        return replace(self, rows=df, in_files=False)

    def of_batch(self, batch_df: DataFrame) -> Examples:
        """Like ``with_rows``, but for a micro-batch of examples, which is treated as the entire input."""
        return replace(self.with_rows(batch_df), screening=Screening(batch_df, {}))


def compute_block_id(table: DataFrame, key: Sequence[str], n_blocks: int) -> Column:
    """Compute the block id: a single integer key, or the hash of any other key, modulo ``n_blocks``."""
    if _is_integer_key(table, key):
        return coalesce(modulo_block(key[0], n_blocks), lit(0))
    return hash_block(*key, n_blocks=n_blocks)


def column_names(columns: str | Sequence[str]) -> tuple[str, ...]:
    """Normalize a column name or a sequence of names to a tuple."""
    return (columns,) if isinstance(columns, str) else tuple(columns)


def from_columns(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    key: str | Sequence[str] = (),
    intercept: bool = False,
) -> Examples:
    """Build examples from numeric columns. ``intercept`` prepends a constant 1 to the features.

    Raises if a column is missing or non-numeric. Rows with a null, NaN or infinite value are rejected.
    """
    if not features:
        raise ValueError("at least one feature column is needed")
    feature_cols = [_as_double(table, name) for name in features]
    label_col = _as_double(table, label)
    checks = {
        "bad_feature": reduce(operator.and_, map(is_finite, feature_cols)),
        "bad_label": is_finite(label_col),
    }
    vector = [lit(1.0), *feature_cols] if intercept else feature_cols
    return extract_valid_examples(
        Screening(table, checks), array(*vector), label_col, len(vector), key
    )


def from_pairs(
    table: DataFrame,
    width: int,
    key: str | Sequence[str] = (),
    features: str = "features",
    label: str = "label",
) -> Examples:
    """Build examples from (vector, label) pairs. A valid pair has ``width`` finite features and a finite label."""
    require_positive("width", width)
    data_type = _type_of(table, features)
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, NumericType)
    ):
        raise TypeError(
            f"column {features!r} must be an array of numbers, not {data_type.simpleString()}"
        )
    vector = col(features).cast("array<double>")
    label_col = _as_double(table, label)
    checks = {
        "no_features": vector.isNotNull(),
        "wrong_length": size(vector) == width,
        "bad_feature": all_finite(vector),
        "bad_label": is_finite(label_col),
    }
    return extract_valid_examples(
        Screening(table, checks), vector, label_col, width, key
    )


def from_pair_rdd(spark: SparkSession, pair_rdd: RDD, width: int) -> Examples:
    """Build examples from an RDD of (vector, label) tuples, keyed by their index as ``pair_id``."""
    rows = pair_rdd.zipWithIndex().map(
        lambda indexed: (indexed[1], *_as_doubles(*indexed[0]))
    )
    return from_pairs(
        spark.createDataFrame(rows, f"pair_id bigint, {PAIR_SCHEMA}"),
        width,
        key="pair_id",
    )


def from_keyed_rdd(spark: SparkSession, keyed_rdd: RDD, width: int) -> Examples:
    """Build examples from an RDD of ``((block_id, pair_id), (vector, label))``, preserving both integer ids.

    The order of the RDD does not matter. Elements with either id missing are rejected.
    """
    rows = keyed_rdd.map(lambda element: (*element[0], *_as_doubles(*element[1])))
    table = spark.createDataFrame(
        rows, f"own_block bigint, pair_id bigint, {PAIR_SCHEMA}"
    )
    checks = {"no_key": expr("own_block IS NOT NULL AND pair_id IS NOT NULL")}
    screening = Screening(table, checks | from_pairs(table, width).screening.checks)
    examples = extract_valid_examples(
        screening, col("features"), col("label"), width, "pair_id"
    )
    return examples.with_blocks(col("own_block"), None)


def extract_valid_examples(
    screening: Screening,
    features: Column,
    label: Column,
    width: int,
    key: str | Sequence[str],
) -> Examples:
    """Return the rows that pass validation as examples in a single block."""
    key = column_names(key)
    for name in key:
        _type_of(screening.table, name)
    new_columns = {"features": features, "label": label, "block_id": lit(0)}
    return Examples(
        screening.table.where(screening.is_usable).withColumns(new_columns),
        width,
        key,
        screening,
    )


def _as_doubles(
    vector: Iterable | None, label: float | None
) -> tuple[list | None, float | None]:
    features = (
        None
        if vector is None
        else [None if value is None else float(value) for value in vector]
    )
    return features, None if label is None else float(label)


def _type_of(table: DataFrame, name: str) -> DataType:
    if name not in table.columns:
        raise ValueError(
            f"the table has no column {name!r}; it has {', '.join(table.columns)}"
        )
    return table.schema[name].dataType


def _as_double(table: DataFrame, name: str) -> Column:
    data_type = _type_of(table, name)
    if not isinstance(data_type, NumericType):
        raise TypeError(
            f"column {name!r} must be numeric, not {data_type.simpleString()}"
        )
    return expr(f"double(`{name}`)")


def _is_integer_key(table: DataFrame, key: Sequence[str]) -> bool:
    return len(key) == 1 and isinstance(_type_of(table, key[0]), IntegralType)
