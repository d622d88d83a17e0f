"""Strict parsing of strings into typed values.

Spark's built-in casts are lenient: they trim whitespace and accept ``2024-3-9`` as a date and
``1d`` as a number. That hides data quality issues in ingested files, so these functions validate
the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from lakewright.sqltext import quote, text_literal

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
SCIENTIFIC_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,3})?\z"
ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, DECIMAL_PATTERN),
    (DateType, ISO_DATE_PATTERN),
)


def parse_sql(col_name: str, data_type: DataType, allow_exponent: bool = False) -> str:
    """Return SQL that casts a string column to ``data_type``, or null if malformed or out of range.

    Decimals are rounded to their scale, with ties away from zero. Integer types are never rounded.
    With ``allow_exponent``, fractional types also accept scientific notation such as ``1.0E7``.
    """
    quoted_col = quote(col_name)
    if isinstance(data_type, StringType):
        return quoted_col
    cast_expr = f"try_cast({quoted_col} AS {data_type.simpleString()})"
    for base_type, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, base_type):
            pattern = (
                SCIENTIFIC_NUMBER_PATTERN
                if allow_exponent and base_type is FractionalType
                else pattern
            )
            return f"CASE WHEN {quoted_col} RLIKE {text_literal(pattern)} THEN {cast_expr} END"
    return cast_expr


def parse_date(col_name: str) -> Column:
    """Parse a string column as a strict yyyy-MM-dd date, returning null for invalid values."""
    return expr(parse_sql(col_name, DateType()))
