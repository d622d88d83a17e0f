"""Routine maintenance for tables that receive many small appends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from lakewright.functions.money import cents, from_cents
from lakewright.operators.rows import union_by_name
from lakewright.scratch import materialize
from lakewright.tables import layout
from lakewright.tables.version_log import DEFAULT_RETENTION
from lakewright.tables.versioned import VersionedTable


def maintain(
    table: VersionedTable,
    cluster_by: Sequence[str],
    control_total_col: str,
    retention: timedelta = DEFAULT_RETENTION,
    min_files: int = 1,
) -> DataFrame:
    """Compact a table, cluster its files, and expire its old versions.

    Returns table statistics from before the job and after each ``stage``. The row count and the
    exact sum of the monetary column ``control_total_col`` serve as checks that the data is unchanged.
    """
    stage_stats = [_collect_table_stats(table, "loaded", control_total_col)]
    if not layout.compact(table):
        table.note("compact")
    stage_stats.append(_collect_table_stats(table, "compacted", control_total_col))
    layout.cluster(table, cluster_by, min_files)
    stage_stats.append(_collect_table_stats(table, "ordered", control_total_col))
    table.expire(retention)
    stage_stats.append(_collect_table_stats(table, "expired", control_total_col))
    return union_by_name(stage_stats)


def _collect_table_stats(
    table: VersionedTable, stage: str, control_total_col: str
) -> DataFrame:
    metric_dfs = [
        table.read().select(
            lit(1).alias("row"), cents(control_total_col).alias("cents")
        ),
        table.data_files().select(lit(1).alias("current_file")),
        table.stored_files().select("size_bytes"),
    ]
    return materialize(
        union_by_name(metric_dfs).agg(
            lit(stage).alias("stage"),
            count("row").alias("row_count"),
            from_cents(F.sum("cents")).alias("amount_total"),
            lit(len(table.log.entries())).alias("readable_versions"),
            count("current_file").alias("data_files"),
            zeroifnull(F.sum("size_bytes")).alias("stored_bytes"),
        )
    )
