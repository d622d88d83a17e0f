"""Permanently erase deleted customers from every table that contains their records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lakewright.operators.cdc import IS_DELETE, get_latest_changes
from lakewright.operators.lookups import join_dimension
from lakewright.operators.rows import union_by_name
from lakewright.retail import CUSTOMER_CHANGES
from lakewright.scratch import materialize, step
from lakewright.session import run_concurrently
from lakewright.tables.kinds import StoredTable, open_table
from lakewright.tables.upserts import UpsertTable

CUSTOMER_KEY = "customer_id"


@step()
def erase_customers(
    change_feed: StoredTable, other_tables: Sequence[StoredTable]
) -> DataFrame:
    """Erase customers whose latest CDC event is a delete, and report the counts per table.

    Their records are also removed from each table's quarantine table. Earlier table versions and
    their data files are purged immediately. The change feed identifies the customers to erase, so
    it is processed last to let a rerun complete an interrupted job.
    """
    latest_changes_df = get_latest_changes(change_feed.read(), CUSTOMER_CHANGES)
    deleted_keys_df = materialize(
        latest_changes_df.filter(IS_DELETE).select(CUSTOMER_KEY)
    )
    reports = run_concurrently(
        change_feed.spark,
        lambda table: _erase_customers(table, deleted_keys_df),
        other_tables,
    )
    return union_by_name([*reports, _erase_customers(change_feed, deleted_keys_df)])


def _erase_customers(table: StoredTable, deleted_keys_df: DataFrame) -> DataFrame:
    quarantine_name = f"{table.name}_quarantine"
    if (
        table.lake.exists(quarantine_name)
        and CUSTOMER_KEY in table.lake.read(quarantine_name).columns
    ):
        _erase_customers(open_table(table.lake, quarantine_name), deleted_keys_df)
    if dict(table.read().dtypes)[CUSTOMER_KEY] == "string":
        deleted_keys_df = deleted_keys_df.select(col(CUSTOMER_KEY).cast("string"))
    rows_before, rows_deleted, customers_erased = (
        table.read()
        .groupBy(CUSTOMER_KEY)
        .count()
        .join(deleted_keys_df.withColumn("is_erased", lit(True)), CUSTOMER_KEY, "left")
        .selectExpr(
            "sum(count)", "sum(count) FILTER (WHERE is_erased)", "count(is_erased)"
        )
        .collect()[0]
    )
    # Always rewrite upsert tables: they also contain tombstones, which are hidden from readers.
    if rows_deleted or isinstance(table, UpsertTable):
        table.rewrite(
            affected=lambda df: join_dimension(
                df, deleted_keys_df, [CUSTOMER_KEY], "left_semi"
            ),
            change=lambda df: join_dimension(
                df, deleted_keys_df, [CUSTOMER_KEY], "left_anti"
            ),
            operation="erase",
        )
    table.purge()
    return table.read().agg(
        lit(table.name).alias("table_name"),
        lit(rows_before or 0).cast("bigint").alias("rows_before"),
        lit(rows_deleted or 0).cast("bigint").alias("rows_deleted"),
        count("*").alias("rows_after"),
        lit(customers_erased).cast("bigint").alias("customers_erased"),
    )
