"""Row-level data quality rules and null checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct

from lakewright.operators.rows import Split, split_rows
from lakewright.sqltext import col, quote_columns


@dataclass(frozen=True)
class Expectations:
    """Named SQL conditions that every row should meet. A null result counts as a failure."""

    rules: Mapping[str, str]

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError("expectations need at least one rule")

    @property
    def all_met(self) -> str:
        """SQL condition for the rows that pass every rule."""
        return " AND ".join(f"({condition})" for condition in self.rules.values())

    def split(self, df: DataFrame) -> Split:
        """Split ``df`` into rows that pass every rule and rows that fail at least one."""
        return split_rows(df, self.all_met)

    def tally(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Count passed and failed rows per group and ``rule_name`` in a single scan.

        ``dropped_rows`` is the number of rows in the group that fail at least one rule.
        """
        row_count = count("*")
        results = [
            struct(
                lit(name).alias("rule_name"),
                count_if(expr(condition)).alias("passed_rows"),
                (row_count - count_if(expr(condition))).alias("failed_rows"),
                (row_count - count_if(expr(self.all_met))).alias("dropped_rows"),
            )
            for name, condition in self.rules.items()
        ]
        grouped = df.groupBy(*quote_columns(group_cols)).agg(
            array(*results).alias("_results")
        )
        return grouped.select(*quote_columns(group_cols), inline("_results"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``total_rows`` and ``null_rows`` for each column in a single scan."""
    results = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(col(name).isNull()).alias("null_rows"),
        )
        for name in columns
    ]
    return df.agg(array(*results).alias("_results")).select(inline("_results"))
