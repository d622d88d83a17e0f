"""Automatic selection of clustering columns based on a table's query patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, when, zeroifnull

from lakewright.operators.ranges import ValueRanges
from lakewright.operators.rows import union_by_name
from lakewright.sqltext import col, literal_rows
from lakewright.tables import layout
from lakewright.tables.kinds import StoredTable
from lakewright.tables.table import Table

FILTER_SCHEMA = "column_name string, low string, high string"
# Number of value ranges used to estimate filter selectivity.
SELECTIVITY_RANGES = 256
# Cluster on a column only if its benefit is at least this fraction of the best column's.
MIN_RELATIVE_BENEFIT = 0.25


class UsageLog:
    """A log of the range filters run against a table, stored one per row in ``<name>_usage``."""

    def __init__(self, table: StoredTable) -> None:
        self.table = table
        self._filters = Table(table.lake, f"{table.name}_usage")
        self._filters.create(FILTER_SCHEMA, f"Filters that were run on {table.name}")

    def scan(self, ranges: Mapping[str, tuple[object, object]]) -> DataFrame:
        """Read the table with an inclusive range filter on each given column, logging each one."""
        df = self.table.read()
        for name, (low, high) in ranges.items():
            df = df.filter(col(name).between(low, high))
        log_entries = [
            (name, str(low), str(high)) for name, (low, high) in ranges.items()
        ]
        self.record(literal_rows(self.table.spark, log_entries, FILTER_SCHEMA))
        return df

    def record(self, filters_df: DataFrame) -> None:
        """Log filters collected elsewhere: ``column_name`` with inclusive ``low`` and ``high``."""
        self._filters.append(filters_df)

    def column_benefits(self) -> dict[str, float]:
        """Estimate how many full scans clustering on each filtered column would have saved.

        A filter's benefit is the fraction of rows outside its range. This is estimated from the
        column's distribution to avoid joining the table with the log. Filters that match most of
        the table contribute little, regardless of how often they ran.
        """
        df = self.table.read()
        filters_df = self._filters.read()
        known_columns_df = filters_df.filter(
            F.col("column_name").isin(df.columns)
        ).select("column_name")
        columns = sorted(
            row.column_name for row in known_columns_df.distinct().collect()
        )
        if not columns:
            return {}
        benefit_dfs = []
        for name, ranges in zip(
            columns, ValueRanges.of(df, columns, SELECTIVITY_RANGES)
        ):
            low, high = (
                F.col(bound).try_cast(df.schema[name].dataType)
                for bound in ("low", "high")
            )
            ranges_spanned = ranges.last_holding(high) - ranges.first_holding(low) + 1
            ranges_scanned = greatest(ranges_spanned, lit(1))
            benefit = when(
                low.isNotNull() & high.isNotNull(), 1 - ranges_scanned / ranges.count
            )
            column_filters_df = filters_df.filter(F.col("column_name") == name)
            benefit_dfs.append(
                column_filters_df.select("column_name", benefit.alias("saving"))
            )
        totals_df = (
            union_by_name(benefit_dfs)
            .groupBy("column_name")
            .agg(zeroifnull(F.sum("saving")))
        )
        return dict(totals_df.collect())


def auto_cluster(
    table: StoredTable, max_columns: int = 2, min_files: int = 1
) -> list[str]:
    """Recluster ``table`` based on its usage log and return the columns, highest benefit first.

    The table is left unchanged if the log contains no selective filters.
    """
    benefits = UsageLog(table).column_benefits()
    threshold = MIN_RELATIVE_BENEFIT * max(benefits.values(), default=0)
    ranked_columns = sorted(benefits, key=lambda name: (-benefits[name], name))
    clustering_columns = [
        name for name in ranked_columns[:max_columns] if benefits[name] >= threshold > 0
    ]
    if clustering_columns:
        layout.zorder(table, clustering_columns, min_files)
    return clustering_columns
