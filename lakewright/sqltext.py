"""Quote identifiers and escape literals for SQL statements and column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, treating dots and spaces as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them into a comma-separated SQL list."""
    return ", ".join(map(quote, names))


def text_literal(value: str) -> str:
    """Escape a string as a SQL literal, for stored definitions that cannot use bind parameters."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def properties_sql(properties: Mapping[str, object]) -> str:
    """Build the ``TBLPROPERTIES`` clause for a table or view."""
    pairs = [
        f"{text_literal(key)} = {text_literal(str(properties[key]))}"
        for key in properties
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def col(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote(name))


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote names so they resolve to top-level columns in ``select``, ``groupBy``, etc."""
    return [quote(name) for name in names]


def as_column(value: str | Column) -> Column:
    """Parse a SQL expression into a Column, or return an existing Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in column_types.items()
    )


def as_schema(schema: str | StructType) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of positional rows.

    The rows are embedded in the query plan, which avoids starting Python workers on the executors.
    """
    schema = as_schema(schema)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(inline(parsed))
