"""Exact arithmetic for monetary amounts stored as doubles.

Floating-point sums depend on evaluation order, so results can vary between clusters. Summing cents
as 64-bit integers is exact, and several times cheaper than summing decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from lakewright.sqltext import quote

MONEY_TYPE = "decimal(20,2)"


def cents_sql(col_name: str) -> str:
    """Return SQL that converts the named column to integer cents, treating NaN as null."""
    return f"CAST(rint(nanvl({quote(col_name)}, NULL) * 100) AS BIGINT)"


def cents(col_name: str) -> Column:
    """Convert the named column to integer cents, treating NaN as null."""
    return expr(cents_sql(col_name))


def from_cents_sql(cents_expr: str) -> str:
    """Return SQL that converts an expression in integer cents to a decimal amount."""
    return f"CAST(CAST({cents_expr} AS decimal(20,0)) / 100 AS {MONEY_TYPE})"


def from_cents(cents_col: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents_col.cast("decimal(20,0)") / 100).cast(MONEY_TYPE)


def money_sum(col_name: str) -> Column:
    """Return the exact sum of the named column, or null if it has no values."""
    return from_cents(F.sum(cents(col_name)))


def money_or_zero(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return coalesce(amount.cast(MONEY_TYPE), lit(0).cast(MONEY_TYPE))


def round_to_whole_units(amount: Column) -> Column:
    """Round a decimal amount to whole currency units, with ties rounded away from zero."""
    return F.round(amount).cast(MONEY_TYPE)
