"""Batch and streaming medallion jobs (bronze, silver, gold) for sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from lakewright.operators.cdc import build_scd1_table
from lakewright.operators.rows import union_by_name
from lakewright.operators.schema import conform_to_schema
from lakewright.plans import medallion_batch, medallion_stream
from lakewright.plans.medallion_stream import Landing
from lakewright.queries.datasets import (
    FIRST_RUN_LAST_DELIVERY,
    dataset,
    register_dataset_table,
    stage_feed_files,
    split_into_runs,
)
from lakewright.queries.shared_sql import (
    CLEAN_SALES,
    CURRENT_PRODUCTS,
    SALE_COLUMNS_SQL,
    exact_sum,
)
from lakewright.reports import sales as sales_reports
from lakewright.retail import PRODUCT_CHANGES, SALE_SCHEMA, clean_sales
from lakewright.scratch import materialize
from lakewright.session import run_concurrently
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table
from lakewright.tables.views import StoredView

# Maps each streaming feed to its (dataset name, key column).
FEEDS = {
    "sales": ("order_feed", "order_id"),
    "products": ("product_feed", "product_id"),
    "customers": ("customer_feed", "customer_id"),
}
REFRESHED_COLUMNS = (
    "product_category",
    "product_name",
    "total_orders",
    "total_revenue",
    "net_revenue",
)


def product_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales metrics per current product from the raw feeds in one batch query."""
    products = build_scd1_table(
        dataset(spark, data_dir, "product_feed"), PRODUCT_CHANGES
    )
    sales = clean_sales(dataset(spark, data_dir, "order_feed"))
    return sales_reports.product_insights(sales, products)


PRODUCT_INSIGHTS_SQL = f"""
    WITH totals AS (
        SELECT product_category, product_name, count(*) AS total_orders,
            sum(quantity)::bigint AS total_quantity_sold,
            {exact_sum("total_amount")} AS total_revenue, count(total_amount) AS priced,
            {exact_sum("discount_amount")} AS total_discounts,
            min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM ({CLEAN_SALES}) JOIN ({CURRENT_PRODUCTS}) USING (product_id) GROUP BY ALL)
    SELECT product_category, product_name, total_orders, total_quantity_sold, total_revenue,
        (sign(total_revenue) * (((abs(total_revenue) * 200)::bigint + priced) // (2 * priced))
            * 0.01)::decimal(20,2) AS avg_order_value,
        total_discounts, (total_revenue - total_discounts)::decimal(20,2) AS net_revenue,
        first_order_date, last_order_date
    FROM totals"""


def bronze_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales CSV files into a bronze table with ingestion time and source file columns."""
    files = stage_feed_files(spark, data_dir, "order_feed").deliver()
    bronze_df = medallion_batch.load_bronze(
        Lakehouse.sandbox(spark), "dev", "order_feed", files.folder(), **files.options
    )
    audit_ddl = "ingestion_date timestamp, file_name string, last_modified_ts timestamp"
    return conform_to_schema(bronze_df, f"{SALE_SCHEMA}, {audit_ddl}, file_path string")


BRONZE_TABLE_LOAD_SQL = f"SELECT {SALE_COLUMNS_SQL}, file_name FROM order_feed"


def silver_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze sales within each file and drop incomplete rows and audit columns."""
    lake = Lakehouse.sandbox(spark)
    register_dataset_table(
        lake, data_dir, "order_feed", f"dev.{medallion_batch.BRONZE_SALES}"
    )
    return medallion_batch.clean_silver(lake, "dev")


SILVER_SALES_CLEAN_SQL = f"""
    SELECT {SALE_COLUMNS_SQL} FROM (SELECT DISTINCT {SALE_COLUMNS_SQL}, file_name FROM order_feed)
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(total_amount) AND NOT isnan(discount_amount)"""


def medallion_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the CSV files and return the top five customers and products."""
    files = stage_feed_files(spark, data_dir, "order_feed").deliver()
    return medallion_batch.run(
        Lakehouse.sandbox(spark), "dev", files.folder(), **files.options
    )


MEDALLION_BATCH_JOB_SQL = f"""
    WITH silver AS ({SILVER_SALES_CLEAN_SQL}),
    totals AS (
        SELECT 'top_5_customers' AS report, customer_id AS entity_id,
            {exact_sum("total_amount")} AS total_sales
        FROM silver GROUP BY ALL
        UNION ALL
        SELECT 'top_5_products', product_id, round({exact_sum("total_amount")})::decimal(20,2)
        FROM silver GROUP BY ALL)
    SELECT report,
        row_number() OVER (PARTITION BY report ORDER BY total_sales DESC, entity_id)::int AS place,
        entity_id, total_sales
    FROM totals QUALIFY place <= 5"""


def bronze_streaming_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds into bronze tables over two runs and count the rows per file."""
    lake = Lakehouse.sandbox(spark)

    def ingest_feed(feed: str) -> DataFrame:
        dataset_name, key_column = FEEDS[feed]
        files = stage_feed_files(spark, data_dir, dataset_name)
        for cutoff in (FIRST_RUN_LAST_DELIVERY, None):
            landing_zone = Landing(files.deliver(cutoff).folder(), files.options)
            bronze_df = medallion_stream.land_bronze(lake, feed, landing_zone)
        return bronze_df.groupBy(lit(dataset_name).alias("feed"), "file_name").agg(
            count("*").alias("row_count"),
            count_if(isnull(key_column)).alias("null_key_rows"),
            F.min("load_date").alias("load_date"),
        )

    return union_by_name(run_concurrently(spark, ingest_feed, FEEDS))


BRONZE_STREAMING_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset_name}' AS feed, file_name, count(*) AS row_count,
        count(*) - count({key_column}) AS null_key_rows FROM {dataset_name} GROUP BY ALL"""
    for dataset_name, key_column in FEEDS.values()
)


def medallion_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job twice, adding files between runs, and return the gold report."""
    lake = Lakehouse.sandbox(spark)
    staged_feeds = run_concurrently(
        spark, lambda feed: stage_feed_files(spark, data_dir, FEEDS[feed][0]), FEEDS
    )
    for cutoff in (FIRST_RUN_LAST_DELIVERY, None):
        landing_zones = [
            Landing(files.deliver(cutoff).folder(), files.options)
            for files in staged_feeds
        ]
        gold_df = medallion_stream.run(lake, *landing_zones)
    return gold_df


MEDALLION_STREAM_JOB_SQL = PRODUCT_INSIGHTS_SQL


def product_insights_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product materialized view after each of two loads and return both snapshots."""
    lake = Lakehouse.sandbox(spark)
    sales_table = Table(lake, "bronze.sales")
    changes_table = Table(lake, "bronze.products")
    view = StoredView(
        lake,
        "gold.product_insights",
        lambda: sales_reports.product_insights(
            clean_sales(sales_table.read()),
            build_scd1_table(changes_table.read(), PRODUCT_CHANGES),
        ).select(*REFRESHED_COLUMNS),
        comment="Orders and revenue for each current product category and name",
    )
    batches = zip(
        split_into_runs(dataset(spark, data_dir, "order_feed")),
        split_into_runs(dataset(spark, data_dir, "product_feed")),
    )
    snapshots = []
    for refresh_no, (new_sales, new_changes) in enumerate(batches, start=1):
        sales_table.append(new_sales)
        changes_table.append(new_changes)
        snapshots.append(
            materialize(view.refresh().selectExpr(f"{refresh_no} AS refresh_no", "*"))
        )
    return union_by_name(snapshots)


PRODUCT_INSIGHTS_REFRESH_SQL = f"""
    SELECT refresh_no, {", ".join(REFRESHED_COLUMNS)}
    FROM (
        (WITH early_orders AS (SELECT * FROM order_feed WHERE delivery <= {FIRST_RUN_LAST_DELIVERY}),
            early_products AS (SELECT * FROM product_feed WHERE delivery <= {FIRST_RUN_LAST_DELIVERY})
        SELECT 1 AS refresh_no, * FROM (
            WITH order_feed AS (FROM early_orders), product_feed AS (FROM early_products)
            SELECT * FROM ({PRODUCT_INSIGHTS_SQL})))
        UNION ALL
        SELECT 2, * FROM ({PRODUCT_INSIGHTS_SQL}))"""
