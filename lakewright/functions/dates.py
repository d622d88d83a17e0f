"""Calendar expressions shared by the date dimension and the fact tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    month,
    quarter,
    trunc,
    weekday,
    year,
)

SATURDAY = 5


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_columns(date_col: Column) -> list[Column]:
    """Return the date dimension columns. Month and day names are English regardless of locale."""
    return [
        date_key(date_col).alias("date_key"),
        date_col.alias("calendar_date"),
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        date_format(date_col, "MMMM").alias("month_name"),
        date_format(date_col, "EEEE").alias("day_of_week"),
        (weekday(date_col) >= SATURDAY).alias("is_weekend"),
    ]
