"""Sales, inventory and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.cdc import build_scd1_table
from lakewright.queries.datasets import dataset, load_datasets
from lakewright.queries.shared_sql import (
    CLEAN_SALES,
    CURRENT_PRODUCTS,
    exact_sum,
    strict_cast_sql,
)
from lakewright.reports import identity, inventory, sales
from lakewright.retail import PRODUCT_CHANGES, clean_sales

STOCK_POSITIONS_SQL = """
    SELECT snapshot_date, product_key, store_key, coalesce(max(stock_on_hand), 0) AS stock,
        coalesce(max(stock_received), 0) AS receipts
    FROM stage_inventory WHERE COLUMNS('_(date|key)$') IS NOT NULL GROUP BY ALL"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five current products in each category by total sales."""
    order_lines, product_changes = load_datasets(
        spark, data_dir, "order_feed", "product_feed"
    )
    products = build_scd1_table(product_changes, PRODUCT_CHANGES)
    return sales.top_products_per_category(clean_sales(order_lines), products)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
    SELECT product_category, row_number() OVER (
            PARTITION BY product_category ORDER BY total_sales DESC, product_id)::int AS place,
        product_id, product_name, total_sales
    FROM (SELECT product_id, round({exact_sum("total_amount")})::decimal(20,2) AS total_sales
        FROM ({CLEAN_SALES}) WHERE total_amount IS NOT NULL GROUP BY ALL)
    JOIN ({CURRENT_PRODUCTS}) USING (product_id) QUALIFY place <= 5"""


def sales_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the customer's state of residence as of the order date."""
    order_lines, customer_changes = load_datasets(
        spark, data_dir, "order_feed", "customer_feed"
    )
    return sales.sales_by_state_at_order(clean_sales(order_lines), customer_changes)


SALES_AT_CUSTOMER_VERSION_SQL = f"""
    WITH dated AS (
        SELECT *, {strict_cast_sql("order_date", "date")} AS day FROM ({CLEAN_SALES})),
    changes AS (
        SELECT * FROM customer_feed WHERE sequence_num IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id, sequence_num)),
    in_force AS (
        SELECT customer_id, day, customer_state, true AS found
        FROM (SELECT DISTINCT customer_id, day FROM dated) JOIN changes USING (customer_id)
        WHERE changed_at < day + 1
        QUALIFY sequence_num = max(sequence_num) OVER (PARTITION BY customer_id, day)
            AND operation IS DISTINCT FROM 'DELETE')
    SELECT date_trunc('month', day)::date AS order_month, found IS NOT NULL AS matched,
        customer_state, count(*) AS line_count,
        coalesce({exact_sum("total_amount")}, 0) AS total_sales
    FROM dated LEFT JOIN in_force USING (customer_id, day) WHERE day IS NOT NULL GROUP BY ALL"""


def return_rate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sales and returns into net revenue and return rate per month and category."""
    tables = load_datasets(
        spark, data_dir, "stage_sales", "stage_returns", "stage_products"
    )
    return sales.return_rates(*tables)


RETURN_RATE_METRICS_SQL = """
    WITH events AS (
        SELECT order_date AS day, product_key, quantity AS sold,
            quantity * unit_price::decimal(20,2) AS earned
        FROM stage_sales
        UNION ALL BY NAME
        SELECT return_date AS day, product_key, quantity AS back, return_amount FROM stage_returns)
    SELECT date_trunc('month', day)::date AS month_start, category,
        coalesce(sum(sold), 0)::bigint AS sold_units,
        coalesce(sum(earned), 0)::decimal(20,2) AS revenue,
        coalesce(sum(back), 0)::bigint AS returned_units,
        coalesce(sum(return_amount), 0)::decimal(20,2) AS refunds,
        (revenue - refunds)::decimal(20,2) AS net_revenue,
        returned_units / nullif(sold_units, 0) AS return_rate
    FROM events LEFT JOIN stage_products USING (product_key) GROUP BY 1, 2"""


def inventory_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sell-through (units sold / opening stock) per store and category."""
    tables = load_datasets(
        spark, data_dir, "stage_inventory", "stage_sales", "stage_products"
    )
    return inventory.sell_through(*tables)


INVENTORY_SELL_THROUGH_SQL = f"""
    WITH selling AS (
        SELECT p.*, (SELECT coalesce(sum(quantity), 0) FROM stage_sales s
            WHERE s.product_key = p.product_key AND s.store_key = p.store_key
                AND date_trunc('month', order_date) = date_trunc('month', snapshot_date)) AS sold
        FROM ({STOCK_POSITIONS_SQL}) p)
    SELECT snapshot_date, store_key, category, count(*) AS positions,
        count(*) FILTER (stock <= 0) AS out_of_stock, sum(stock)::bigint AS opening_stock,
        sum(sold)::bigint AS sold_units,
        CASE WHEN opening_stock > 0 THEN sold_units / opening_stock END AS sell_through
    FROM selling LEFT JOIN stage_products USING (product_key) GROUP BY 1, 2, 3"""


def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll book stock forward from receipts and sales, and reconcile it with counted stock."""
    return inventory.roll_forward(
        *load_datasets(spark, data_dir, "stage_inventory", "stage_sales")
    )


STOCK_ROLL_FORWARD_SQL = f"""
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER shelf AS step, lag(snapshot_date) OVER shelf AS since
        FROM ({STOCK_POSITIONS_SQL})
        WINDOW shelf AS (PARTITION BY product_key, store_key ORDER BY snapshot_date)),
    steps AS MATERIALIZED (
        SELECT p.*, (SELECT coalesce(sum(quantity), 0)::bigint FROM stage_sales s
            WHERE s.product_key = p.product_key AND s.store_key = p.store_key
                AND order_date >= since AND order_date < snapshot_date) AS sold_units
        FROM numbered p),
    book AS (
        SELECT *, stock::bigint AS book_stock FROM steps WHERE step = 1
        UNION ALL
        SELECT s.*, greatest(b.book_stock + s.receipts - s.sold_units, 0)
        FROM steps s JOIN book b
            ON s.product_key = b.product_key AND s.store_key = b.store_key AND s.step = b.step + 1)
    SELECT product_key, store_key, snapshot_date, stock AS counted_stock, receipts, sold_units,
        book_stock, stock - book_stock AS stock_gap
    FROM book"""


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared email address or phone number."""
    return identity.people(dataset(spark, data_dir, "contacts"))


CONTACT_IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE details AS (
        SELECT customer_id, translate(trim(email_address, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS detail
        FROM contacts WHERE contains(email_address, '@')
        UNION ALL
        SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS detail
        FROM contacts WHERE length(detail) >= 7 AND trim(detail, '0') <> ''),
    hubs AS (
        SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY detail) AS other
        FROM details),
    links AS (SELECT one, other FROM hubs UNION SELECT other, one FROM hubs),
    reached AS (
        SELECT customer_id, customer_id AS origin FROM contacts
        WHERE customer_id NOT IN (SELECT one FROM links WHERE other < one)
        UNION
        SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE other > origin)
    SELECT customer_id, min(origin) AS person_id,
        count(*) OVER (PARTITION BY min(origin)) AS account_count
    FROM reached GROUP BY customer_id"""
