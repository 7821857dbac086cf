"""Quarantine for invalid rows: they are counted, logged and stored separately, never silently dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from slopewise.sinks.folders import OutputFolder
from slopewise.sources.examples import OK, Screening

log = logging.getLogger(__name__)


def set_aside(
    screening: Screening,
    folder: OutputFolder | None = None,
    n_used: int | None = None,
    table: str = "rejected",
) -> int:
    """Log and return the number of rejected rows. If ``folder`` is given, write them to its ``table``.

    Pass ``n_used`` if the valid rows have already been counted, to avoid an extra scan.
    """
    if folder is not None:
        folder.table(table).replace(screening.rejected)
    if n_used is not None:
        n_input = screening.n_input
        n_rejected = screening.n_input - n_used
    elif folder is not None:
        n_input = screening.n_input
        n_rejected = folder.table(table, "status string").read().count()
    else:
        n_input, n_rejected = screening.table.agg(
            count("*"), count_if(screening.status != OK)
        ).first()
    log.log(
        logging.WARNING if n_rejected else logging.INFO,
        "set aside %d of %d rows as unusable",
        n_rejected,
        n_input,
    )
    return n_rejected


class LoadedTables:
    """The two output tables of a load: ``examples`` for valid rows and ``quarantine`` for rejected rows.

    Both are partitions of the folder's ``loaded`` table, so the input is read once and they are
    committed atomically. If ``streamed`` is set, each load appends; otherwise it overwrites.
    """

    def __init__(
        self,
        folder: OutputFolder,
        example_schema: str,
        quarantine_schema: str,
        streamed: bool = False,
    ) -> None:
        examples = StructType.fromDDL(example_schema)
        quarantine = StructType.fromDDL(quarantine_schema)
        merged_schema = StructType(
            list({field.name: field for field in (*examples, *quarantine)}.values())
        )
        self._table = folder.table(
            "loaded", merged_schema.add("status", "string").add("part", "string")
        )
        self._example_columns = examples.names
        self._quarantine_columns = quarantine.names
        self._streamed = streamed

    def load(self, screening: Screening, batch_id: int | None = None) -> DataFrame:
        """Write a full input or one micro-batch, and return the written rows with their ``status``."""
        write = self._table.append if self._streamed else self._table.replace
        write(self._sorted_out(screening), batch_id, partition_by=["part"])
        return self._table.read()

    def examples(self) -> DataFrame:
        """Return the valid rows."""
        return self._part("examples").select(*self._example_columns)

    def quarantine(self) -> DataFrame:
        """Return the rejected rows, with the rejection reason in ``status``."""
        return self._part("quarantine").select(*self._quarantine_columns, "status")

    def _part(self, name: str) -> DataFrame:
        stored_df = (
            self._table.read_appended() if self._streamed else self._table.read()
        )
        return stored_df.where(col("part") == name)

    def _sorted_out(self, screening: Screening) -> DataFrame:
        """Tag each row with its target partition, setting columns outside that partition's schema to null."""
        is_valid = f"status = '{OK}'"
        columns = {
            name: f"if({is_valid}, `{name}`, NULL)" for name in self._example_columns
        }
        for name in self._quarantine_columns:
            columns[name] = (
                f"`{name}`" if name in columns else f"if({is_valid}, NULL, `{name}`)"
            )
        return screening.table.withColumn("status", screening.status).selectExpr(
            *(f"{expr} AS `{name}`" for name, expr in columns.items()),
            "status",
            f"if({is_valid}, 'examples', 'quarantine') AS part",
        )
