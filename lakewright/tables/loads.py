"""Whole-table loads, with the type and null checks that Parquet tables lack."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, when
from pyspark.sql.types import StructType

from lakewright.operators.quality import null_counts
from lakewright.operators.rows import split_rows
from lakewright.operators.schema import convert_or_null_sql
from lakewright.scratch import materialize
from lakewright.sources.records import Records
from lakewright.sqltext import as_schema, quote, text_literal
from lakewright.tables.table import REQUIRED_PROPERTY, Table


class ColumnSpec(NamedTuple):
    """A declared column."""

    name: str
    data_type: str
    comment: str
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A declared table. Every later write must fill its required columns; its key is only noted."""

    comment: str
    columns: Sequence[ColumnSpec]
    primary_key: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        """The columns with their types and comments."""
        return as_schema(
            ", ".join(
                f"{quote(column.name)} {column.data_type} COMMENT {text_literal(column.comment)}"
                for column in self.columns
            )
        )

    def declare(self, table: Table) -> None:
        """Create ``table`` if absent, and record its key and required columns."""
        table.create(self.schema, self.comment)
        required = [column.name for column in self.columns if column.required]
        table.set_properties(
            {
                "primary_key": ",".join(self.primary_key),
                REQUIRED_PROPERTY: ",".join(required),
            }
        )


class LoadCounts(NamedTuple):
    """How many rows a load stored, and how many it quarantined."""

    loaded: int
    rejected: int


def load_files(table: Table, records: Records, *extra: Column) -> None:
    """Create or replace ``table`` from files that were read, with ``extra`` columns.

    JSON that could not be parsed replaces ``<table>_quarantine``.
    """
    if records.file_format == "json":
        table.sibling("quarantine").replace(records.unreadable())
    table.replace(records.rows(*extra))


def load_typed(table: Table, spec: TableSpec, rows: DataFrame) -> LoadCounts:
    """Convert ``rows`` to the declared columns and make them the table's rows.

    A row is rejected if a value does not convert or a required column is null. Rejected rows
    replace ``<table>_quarantine``, unchanged and with their ``faulty_columns``. Undeclared columns
    are dropped. The table's definition and comments stay, so a rerun changes nothing.
    """
    spec.declare(table)
    supplied = {name.lower() for name in rows.columns}
    typed, faults = [], {}
    for column, field in zip(spec.columns, spec.schema):
        value = convert_or_null_sql(rows.schema, field)
        typed.append(f"{value} AS {quote(column.name)}")
        if column.required:
            faults[column.name] = f"{value} IS NULL"
        elif column.name.lower() in supplied:
            faults[column.name] = (
                f"{value} IS NULL AND {quote(column.name)} IS NOT NULL"
            )

    rejected, accepted = split_rows(rows, " OR ".join(faults.values()) or "false")
    blamed = concat_ws(
        ",", *[when(expr(fault), name) for name, fault in faults.items()]
    )
    quarantine = table.sibling("quarantine")
    quarantine.replace(rejected.withColumn("faulty_columns", blamed))
    table.replace_rows(accepted.selectExpr(*typed), "load")
    return LoadCounts(table.read().count(), quarantine.read().count())


def load_if_complete(
    table: Table, rows: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Overwrite ``table`` with ``rows`` only if no required column has a null.

    Returns ``total_rows``, ``null_rows`` and ``load_accepted`` for each required ``column_name``.
    A refused load writes nothing.
    """
    counts = materialize(null_counts(rows, required))
    accepted = not any(column.null_rows for column in counts.collect())
    if accepted:
        table.write(rows, "overwrite")
    return counts.withColumn("load_accepted", lit(accepted))
