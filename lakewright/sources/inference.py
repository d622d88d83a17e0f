"""Infer types for string columns from all values rather than a sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, lit, posexplode
from pyspark.sql.types import DateType, StructType

from lakewright.functions.parsing import (
    SCIENTIFIC_NUMBER_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    DECIMAL_PATTERN,
    parse_sql,
)
from lakewright.sqltext import as_schema, quote_columns, to_ddl, text_literal

_INT, _BIGINT, _DECIMAL, _EXPONENT, _DAY, _TIME, _TRUTH, _TEXT = range(8)
_VALUE_KIND_SQL = f"""
    CASE
        WHEN value RLIKE {text_literal(DECIMAL_PATTERN)} THEN CASE
            WHEN contains(value, '.') THEN {_DECIMAL}
            WHEN try_cast(value AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_INT}
            WHEN try_cast(value AS bigint) IS NOT NULL THEN {_BIGINT}
            ELSE {_DECIMAL} END
        WHEN {parse_sql("value", DateType())} IS NOT NULL THEN {_DAY}
        WHEN value RLIKE {text_literal(SCIENTIFIC_NUMBER_PATTERN)} THEN {_EXPONENT}
        WHEN value RLIKE {text_literal(ISO_TIMESTAMP_PATTERN)} AND try_cast(value AS timestamp) IS NOT NULL
            THEN {_TIME}
        WHEN lower(value) IN ('true', 'false') THEN {_TRUTH}
        ELSE {_TEXT} END"""
# Candidate types in order of precedence, mapped to the value kinds each can represent.
_KINDS_BY_TYPE = {
    "int": (_INT,),
    "bigint": (_INT, _BIGINT),
    "double": (_INT, _BIGINT, _DECIMAL, _EXPONENT),
    "date": (_DAY,),
    "timestamp": (_DAY, _TIME),
    "boolean": (_TRUTH,),
}
_PLAIN_KINDS = (_INT, _BIGINT, _DECIMAL, _DAY)


def count_value_kinds(df: DataFrame) -> DataFrame:
    """Return the ``count`` of non-null values per ``column_name`` and ``kind`` in a single pass."""
    values = array(*quote_columns(df.columns)).cast("array<string>")
    names = lit(df.columns).cast("array<string>")
    return (
        df.select(posexplode(values).alias("position", "value"))
        .filter("value IS NOT NULL")
        .groupBy("position", expr(_VALUE_KIND_SQL).alias("kind"))
        .count()
        .select(get(names, "position").alias("column_name"), "kind", "count")
    )


def resolve_column_types(
    kind_counts_df: DataFrame, plain_only: bool = False
) -> DataFrame:
    """Derive ``inferred_type`` and ``filled_values`` per column from :func:`count_value_kinds`.

    The type is the first of int, bigint, double, date, timestamp, boolean and string that fits all
    values. With ``plain_only``, scientific notation, timestamps and booleans count as strings.
    """

    def build_predicate(kinds: Sequence[int]) -> str:
        allowed = [kind for kind in kinds if kind in _PLAIN_KINDS or not plain_only]
        return (
            f"every(kind IN ({', '.join(map(str, allowed))}))" if allowed else "false"
        )

    cases = " ".join(
        f"WHEN {build_predicate(kinds)} THEN '{name}'"
        for name, kinds in _KINDS_BY_TYPE.items()
    )
    return kind_counts_df.groupBy("column_name").agg(
        expr(f"CASE {cases} ELSE 'string' END AS inferred_type"),
        F.sum("count").alias("filled_values"),
    )


def infer_schema(
    df: DataFrame, hints: str | StructType | None = None, lasting: bool = False
) -> StructType:
    """Infer a schema for ``df``. Columns in ``hints`` use the given types and are not scanned.

    All-null columns default to string. With ``lasting``, the schema must also fit future files, so
    integers are widened to bigint and all-null columns are omitted until they contain values.
    """
    types = {
        f.name.lower(): f.dataType.simpleString()
        for f in as_schema(hints or StructType())
    }
    untyped_columns = [name for name in df.columns if name.lower() not in types]
    if untyped_columns:
        for name, inferred_type, _ in resolve_column_types(
            count_value_kinds(df.select(*quote_columns(untyped_columns)))
        ).collect():
            types[name.lower()] = (
                "bigint" if lasting and inferred_type == "int" else inferred_type
            )
    output_columns = [
        name for name in df.columns if name.lower() in types or not lasting
    ]
    ddl = to_ddl({name: types.get(name.lower(), "string") for name in output_columns})
    return as_schema(ddl or StructType())
