"""Queries that build and load the star schema and compute its metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewright.operators.rows import union_by_name
from lakewright.plans import star_schema
from lakewright.queries.datasets import (
    TRADING_PERIOD,
    dataset,
    load_datasets,
    load_staged_extracts,
)
from lakewright.star import dimensions, facts, seeded
from lakewright.star.model import SALES_METRICS
from lakewright.tables.lakehouse import Lakehouse

DIMENSIONS = ("stage_products", "stage_customers", "stage_stores")

REVENUE_SQL = "sum(quantity * unit_price::decimal(20,2))::decimal(20,2)"
SALES_WITH_DIMENSIONS_SQL = """
    SELECT s.*, category, unit_cost, segment, channel, stage_stores.region
    FROM stage_sales s LEFT JOIN stage_products USING (product_key)
    LEFT JOIN stage_customers USING (customer_key) LEFT JOIN stage_stores USING (store_key)"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the seven tables from the staged extracts, and return per-table metrics."""
    tables = star_schema.build_tables_from_extracts(
        load_staged_extracts(spark, data_dir), *TRADING_PERIOD
    )
    return star_schema.load(Lakehouse.sandbox(spark), "dev", "star", tables)


def _loaded_table_sql(
    name: str, source_table: str, key: str, is_orphan: str, amount: str
) -> str:
    return f"""
        SELECT '{name}' AS table_name, count(*) AS rows_loaded,
            (SELECT count(*) FROM {source_table}) - count(*) AS rows_rejected,
            (SELECT count(*) FROM (SELECT 1 FROM {name} GROUP BY {key} HAVING count(*) > 1))
                AS repeated_keys,
            count(*) FILTER ({is_orphan}) AS orphan_rows, {amount}::decimal(20,2) AS amount_total
        FROM {name}"""


def _is_orphan_sql(date_column: str, *parents: str) -> str:
    orphan_checks = [
        f"{parent}_key NOT IN (SELECT {parent}_key FROM dim_{parent})"
        for parent in parents
    ]
    return " OR ".join(
        [f"{date_column} NOT IN (SELECT day FROM dim_date)", *orphan_checks]
    )


_LOADED_TABLES = " UNION ALL ".join(
    [
        _loaded_table_sql("dim_date", "dim_date", "day", "false", "NULL"),
        _loaded_table_sql(
            "dim_product", "stage_products", "product_key", "false", "NULL"
        ),
        _loaded_table_sql(
            "dim_customer", "stage_customers", "customer_key", "false", "NULL"
        ),
        _loaded_table_sql("dim_store", "stage_stores", "store_key", "false", "NULL"),
        _loaded_table_sql(
            "fact_sales",
            "stage_sales",
            "order_id",
            _is_orphan_sql("order_date", "product", "customer", "store"),
            REVENUE_SQL,
        ),
        _loaded_table_sql(
            "fact_returns",
            "stage_returns",
            "return_id",
            _is_orphan_sql("return_date", "product", "customer")
            + " OR order_id NOT IN (SELECT order_id FROM fact_sales)",
            "sum(return_amount)",
        ),
        _loaded_table_sql(
            "fact_inventory",
            "stage_inventory",
            "snapshot_date, product_key, store_key",
            _is_orphan_sql("snapshot_date", "product", "store"),
            "NULL",
        ),
    ]
)
STAR_SCHEMA_LOAD_SQL = f"""
    WITH dim_date AS (SELECT DATE '2024-01-01' + range::int AS day FROM range(731)),
    dim_product AS (FROM stage_products),
    dim_customer AS (FROM stage_customers),
    dim_store AS (FROM stage_stores),
    fact_sales AS (FROM stage_sales WHERE COLUMNS('_(id|key|date)$') IS NOT NULL),
    fact_returns AS (FROM stage_returns WHERE COLUMNS('_(id|key|date)$') IS NOT NULL),
    fact_inventory AS (FROM stage_inventory WHERE COLUMNS('_(id|key|date)$') IS NOT NULL)
    {_LOADED_TABLES}"""


def seeded_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a demo star schema with real keys and synthetic attributes, prices and stock."""
    tables = star_schema.build_tables_from_seed(
        load_staged_extracts(spark, data_dir), *TRADING_PERIOD
    )
    return star_schema.load(Lakehouse.sandbox(spark), "dev", "demo", tables)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-year date dimension that ends on the latest order date."""
    return dimensions.build_rolling_date_dimension(
        dataset(spark, data_dir, "stage_sales"), "order_date"
    )


DATE_DIMENSION_SQL = """
    SELECT strftime(d, '%Y%m%d')::int AS date_key, d AS calendar_date, year(d)::int AS year,
        quarter(d)::int AS quarter, month(d)::int AS month, monthname(d) AS month_name,
        dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
    FROM (SELECT (SELECT max(order_date) FROM stage_sales) - range::int AS d FROM range(731))
    WHERE d IS NOT NULL"""


def dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive SKUs and display names from the surrogate keys of all three dimensions."""
    products, customers, stores = load_datasets(spark, data_dir, *DIMENSIONS)
    labelled_dimensions = {
        "product": dimensions.label_products(products),
        "customer": dimensions.label_customers(customers),
        "store": dimensions.label_stores(stores),
    }
    return union_by_name(
        df.withColumnsRenamed(
            {f"{name}_key": "surrogate_key", f"{name}_name": "display_name"}
        ).withColumn("dimension_name", lit(name))
        for name, df in labelled_dimensions.items()
    ).select("dimension_name", "surrogate_key", "sku", "display_name")


DIMENSION_LABELS_SQL = """
    SELECT 'product' AS dimension_name, product_key AS surrogate_key,
        printf('SKU-%04d', product_key) AS sku, concat_ws(' ', brand, category, sku) AS display_name
    FROM stage_products
    UNION ALL
    SELECT 'customer', customer_key, NULL, printf('Customer %04d', customer_key)
    FROM stage_customers
    UNION ALL
    SELECT 'store', store_key, NULL, printf('Store %02d', store_key) FROM stage_stores"""


def seeded_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic segment, region and signup date for each customer."""
    return seeded.generate_customers(
        dataset(spark, data_dir, "stage_customers"), *TRADING_PERIOD
    )


def seeded_sales_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic quantity and a price marked up from unit cost per order line."""
    return seeded.generate_sales(
        *load_datasets(spark, data_dir, "stage_sales", "stage_products")
    )


def returns_exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate returns from a deterministic sample of exactly 8% of the complete order lines."""
    return seeded.generate_returns(dataset(spark, data_dir, "stage_sales"))


def fact_sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its date key, dimension attributes and unit cost."""
    return facts.enrich_sales(
        *load_datasets(spark, data_dir, "stage_sales", *DIMENSIONS)
    ).select(
        *("order_id", "date_key", "product_key", "customer_key", "store_key"),
        *("quantity", "unit_price", "revenue"),
        *("category", "segment", "channel", "unit_cost", "price_in_band"),
    )


FACT_SALES_LOOKUP_SQL = f"""
    WITH banded AS (
        SELECT *, (abs(unit_cost) * 1300)::bigint AS mills,
            sign(unit_cost) * ((mills + 4 + mills // 10 % 2) // 10) * 0.01 AS lowest_price
        FROM ({SALES_WITH_DIMENSIONS_SQL}))
    SELECT order_id, strftime(order_date, '%Y%m%d')::int AS date_key, product_key, customer_key,
        store_key, quantity, unit_price,
        (quantity * unit_price::decimal(20,2))::decimal(20,2) AS revenue,
        category, segment, channel, unit_cost,
        unit_price BETWEEN lowest_price AND unit_cost * 2 AS price_in_band
    FROM banded"""


def inventory_snapshot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact for every product in every store over the last six months."""
    tables = load_datasets(
        spark, data_dir, "stage_products", "stage_stores", "stage_inventory"
    )
    return facts.build_inventory_snapshot(*tables, end=TRADING_PERIOD[1])


INVENTORY_SNAPSHOT_GRID_SQL = """
    WITH grid AS (
        SELECT make_date(2025, range, 1) AS snapshot_date, product_key, store_key
        FROM range(7, 13), stage_products, stage_stores)
    SELECT strftime(snapshot_date, '%Y%m%d')::int AS snapshot_date_key, product_key, store_key,
        coalesce(max(i.stock_on_hand), 0) AS stock_on_hand,
        coalesce(max(i.stock_received), 0) AS stock_received, count(i.store_key) > 0 AS counted
    FROM grid LEFT JOIN stage_inventory i USING (snapshot_date, product_key, store_key)
    GROUP BY ALL"""


def metric_view_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all six sales measures by month, category, segment and channel."""
    view = SALES_METRICS.over(partial(dataset, spark, data_dir))
    return view.select(
        ["order_month", "category", "segment", "channel"], list(view.measures)
    )


METRIC_VIEW_SALES_SQL = f"""
    SELECT date_trunc('month', order_date)::date AS order_month, category, segment, channel,
        count(*) AS line_count, sum(quantity)::bigint AS units, {REVENUE_SQL} AS revenue,
        sum(quantity * (unit_price - unit_cost)::decimal(20,2))::decimal(20,2) AS gross_margin,
        count(DISTINCT customer_key) AS customer_count,
        revenue::double / nullif(units, 0) AS revenue_per_unit
    FROM ({SALES_WITH_DIMENSIONS_SQL}) GROUP BY 1, 2, 3, 4"""


def metric_view_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one metric view at four grains, recomputing the distinct customer count per grain."""
    view = SALES_METRICS.over(partial(dataset, spark, data_dir))
    grains = {
        "by_region_channel": ["region", "channel"],
        "by_channel": ["channel"],
        "totals": [],
    }
    metrics = view.select_grains(grains, ["revenue", "customer_count"])
    dimension_values = metrics.filter("grain = 'by_region_channel'").select(
        lit("dimension_values").alias("grain"), "region", "channel"
    )
    return union_by_name([metrics, dimension_values]).withColumnRenamed(
        "grain", "selection"
    )


METRIC_VIEW_SELECTIONS_SQL = f"""
    SELECT CASE grouping(region, channel) WHEN 0 THEN 'by_region_channel' WHEN 2 THEN 'by_channel'
            ELSE 'totals' END AS selection,
        region, channel, {REVENUE_SQL} AS revenue, count(DISTINCT customer_key) AS customer_count
    FROM ({SALES_WITH_DIMENSIONS_SQL}) GROUP BY ROLLUP (channel, region)
    UNION ALL
    SELECT DISTINCT 'dimension_values', region, channel, NULL::decimal(20,2), NULL::bigint
    FROM ({SALES_WITH_DIMENSIONS_SQL})"""
