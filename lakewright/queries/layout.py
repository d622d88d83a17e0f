"""Table compaction, clustering and statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from lakewright.plans.maintenance import maintain
from lakewright.queries.datasets import dataset
from lakewright.queries.shared_sql import ALL_SALES, exact_sum
from lakewright.retail import SALE_COLUMNS
from lakewright.tables import layout
from lakewright.tables.detail import describe_table
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table
from lakewright.tables.versioned import VersionedTable


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a sales table written with one small file per source file."""
    feed = dataset(spark, data_dir, "order_feed")
    source_file_count = feed.select("file_name").distinct().count()
    table = VersionedTable(Lakehouse.sandbox(spark), "silver.sales")
    table.append(feed.select(*SALE_COLUMNS).repartition(max(source_file_count, 1)))
    layout.compact(table)
    table.purge()
    return layout.read_with_file_name(table)


COMPACT_SMALL_FILES_SQL = ALL_SALES


def zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the sales table so that lookups by customer or product can skip most files."""
    table = Table(Lakehouse.sandbox(spark), "silver.sales")
    table.append(dataset(spark, data_dir, "order_feed").select(*SALE_COLUMNS))
    layout.zorder(table, ["customer_id", "product_id"], min_files=32)
    return layout.read_with_file_name(table)


ZORDER_LAYOUT_SQL = ALL_SALES


def cluster_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster order lines by product and date so that files have non-overlapping key ranges."""
    table = Table(Lakehouse.sandbox(spark), "silver.order_lines")
    table.append(dataset(spark, data_dir, "stage_sales"))
    layout.cluster(table, ["product_key", "order_date"], min_files=8)
    return layout.read_with_file_name(table)


CLUSTER_LAYOUT_SQL = "SELECT * FROM stage_sales"


def table_maintenance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery to a table, then compact it, sort it and expire old versions."""
    feed = dataset(spark, data_dir, "order_feed")
    table = VersionedTable(Lakehouse.sandbox(spark), "silver.sales")
    table.create(feed.select(*SALE_COLUMNS).schema)
    delivery_file_counts = feed.groupBy("delivery").agg(count_distinct("file_name"))
    for delivery, source_file_count in sorted(delivery_file_counts.collect()):
        delivery_df = feed.filter(col("delivery") == delivery).select(*SALE_COLUMNS)
        table.append(delivery_df.repartition(source_file_count))
    return maintain(
        table, ["order_id"], "total_amount", retention=timedelta(0), min_files=4
    )


TABLE_MAINTENANCE_JOB_SQL = f"""
    SELECT unnest(['loaded', 'compacted', 'ordered', 'expired']) AS stage, row_count, amount_total,
        unnest([loads, loads + 1, loads + 2, 1])::int AS readable_versions
    FROM (SELECT count(*) AS row_count, {exact_sum("total_amount")} AS amount_total,
        count(DISTINCT delivery) AS loads FROM order_feed)"""


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments table and report its schema, size, and null, row and file counts."""
    table = Table(Lakehouse.sandbox(spark), "silver.payments")
    table.append(dataset(spark, data_dir, "payments"))
    return describe_table(table)


_PAYMENT_TYPES = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "store_key": "bigint",
    "paid_at": "timestamp_ntz",
    "amount": "decimal(12,2)",
    "payment_method": "string",
    "card_number": "bigint",
}
TABLE_DETAIL_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) - count({name}) AS null_rows, count(*) AS row_count FROM payments"""
    for position, (name, data_type) in enumerate(_PAYMENT_TYPES.items(), start=1)
)
