"""Data quality audits for keys, nulls and feeds, and reconciliation of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewright.operators.cdc import compute_feed_health
from lakewright.operators.keys import find_key_violations, count_orphans
from lakewright.operators.rows import union_by_name
from lakewright.plans.star_schema import build_tables_from_extracts
from lakewright.queries.datasets import TRADING_PERIOD, dataset, load_staged_extracts
from lakewright.queries.shared_sql import (
    CLEAN_SALES,
    LATEST_PRODUCT_CHANGES,
    SALE_COLUMNS_SQL,
    exact_sum,
    strict_cast_sql,
)
from lakewright.reports import reconciliation
from lakewright.retail import CUSTOMER_CHANGES, PRODUCT_CHANGES, clean_sales
from lakewright.session import run_concurrently
from lakewright.star.model import FOREIGN_KEYS, STAGE_KEYS
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.loads import load_if_complete
from lakewright.tables.table import Table

REQUIRED_COLUMNS = {
    "stage_products": ["product_key"],
    "stage_customers": ["customer_key"],
    "stage_stores": ["store_key"],
    "stage_sales": [
        "order_id",
        "order_date",
        "product_key",
        "customer_key",
        "store_key",
    ],
    "stage_returns": [
        "return_id",
        "order_id",
        "return_date",
        "product_key",
        "customer_key",
    ],
    "stage_inventory": ["snapshot_date", "product_key", "store_key"],
}
CHANGE_FEEDS = {"product_feed": PRODUCT_CHANGES, "customer_feed": CUSTOMER_CHANGES}


def not_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged extract only if its required columns have no nulls; report null counts."""
    lake = Lakehouse.sandbox(spark)

    def validate_and_load(name: str) -> DataFrame:
        df = dataset(spark, data_dir, name)
        null_report = load_if_complete(Table(lake, name), df, REQUIRED_COLUMNS[name])
        return null_report.select(lit(name).alias("table_name"), "*")

    return union_by_name(run_concurrently(spark, validate_and_load, REQUIRED_COLUMNS))


_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows FROM {table}"""
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns
)
NOT_NULL_GATE_SQL = f"""
    SELECT *, max(null_rows) OVER (PARTITION BY table_name) = 0 AS load_accepted
    FROM ({_NULL_COUNTS})"""


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate primary keys in the staged extracts."""
    return union_by_name(
        find_key_violations(df, STAGE_KEYS[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in load_staged_extracts(spark, data_dir).items()
    )


def _invalid_keys_sql(table: str, key_columns: list[str]) -> str:
    key_parts_sql = ", ".join(
        f"coalesce({column}::varchar, 'NULL')" for column in key_columns
    )
    has_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    return f"""
        SELECT '{table}' AS table_name, concat_ws('|', {key_parts_sql}) AS key_text,
            if({has_null}, 'null_key', 'repeated') AS fault,
            count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
        FROM {table} whole_row GROUP BY {", ".join(key_columns)} HAVING {has_null} OR count(*) > 1"""


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    _invalid_keys_sql(*entry) for entry in STAGE_KEYS.items()
)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows in the staged extracts for each of the eleven foreign keys."""
    tables = build_tables_from_extracts(
        load_staged_extracts(spark, data_dir), *TRADING_PERIOD
    )
    return count_orphans(tables, FOREIGN_KEYS)


def _orphans_sql(child: str, parent_entity: str, column: str) -> str:
    parent_table = (
        "stage_sales" if parent_entity == "order" else f"stage_{parent_entity}s"
    )
    has_parent = (
        f"EXISTS (SELECT 1 FROM {parent_table} p WHERE p.{column} = c.{column})"
    )
    if parent_entity == "date":
        has_parent = f"{column} BETWEEN DATE '{TRADING_PERIOD[0]}' AND DATE '{TRADING_PERIOD[1]}'"
    return f"""
        SELECT 'fk_{child}_{parent_entity}' AS constraint_name, count({column}) AS checked_rows,
            count(*) - count({column}) AS null_rows,
            count({column}) FILTER (NOT known) AS orphan_rows,
            count(DISTINCT {column}) FILTER (NOT known) AS orphan_keys
        FROM (SELECT {column}, {has_parent} AS known FROM stage_{child} c)"""


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    [
        _orphans_sql("sales", "date", "order_date"),
        _orphans_sql("sales", "product", "product_key"),
        _orphans_sql("sales", "customer", "customer_key"),
        _orphans_sql("sales", "store", "store_key"),
        _orphans_sql("returns", "order", "order_id"),
        _orphans_sql("returns", "date", "return_date"),
        _orphans_sql("returns", "product", "product_key"),
        _orphans_sql("returns", "customer", "customer_key"),
        _orphans_sql("inventory", "date", "snapshot_date"),
        _orphans_sql("inventory", "product", "product_key"),
        _orphans_sql("inventory", "store", "store_key"),
    ]
)


def file_ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, resent, duplicate and late-arriving rows in each ingested sales file."""
    return reconciliation.audit_file_ingestion(dataset(spark, data_dir, "order_feed"))


FILE_INGESTION_AUDIT_SQL = f"""
    WITH timed AS (
        SELECT {SALE_COLUMNS_SQL}, file_name, min(landed_at) OVER (PARTITION BY file_name) AS landed_at
        FROM order_feed),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {SALE_COLUMNS_SQL}, file_name) AS copy_no,
            dense_rank() OVER (PARTITION BY {SALE_COLUMNS_SQL} ORDER BY landed_at, file_name) AS file_no
        FROM timed)
    SELECT file_name, landed_at, count(*) AS row_count,
        count(*) FILTER (copy_no = 1 AND file_no = 1) AS new_rows,
        count(*) FILTER (copy_no = 1 AND file_no > 1) AS resent_rows,
        count(*) FILTER (copy_no > 1) AS repeated_rows,
        count(*) FILTER ({strict_cast_sql("order_date", "date")}
            < date_trunc('month', landed_at) - INTERVAL 1 MONTH) AS late_rows
    FROM numbered GROUP BY file_name, landed_at"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales row counts and amounts between the bronze layer and the gold report."""
    return reconciliation.reconcile_layers(
        dataset(spark, data_dir, "order_feed"), dataset(spark, data_dir, "product_feed")
    )


LAYER_RECONCILIATION_SQL = f"""
    WITH classified AS (
        SELECT total_amount, 1 AS one, CASE
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN deleted IS NULL THEN 'unknown_product'
            WHEN deleted THEN 'deleted_product'
            ELSE 'in_gold' END AS outcome
        FROM (SELECT *, row_number() OVER (PARTITION BY {SALE_COLUMNS_SQL}) AS copy_no FROM order_feed)
        LEFT JOIN ({LATEST_PRODUCT_CHANGES}) USING (product_id))
    SELECT outcome, count(one) AS row_count,
        coalesce({exact_sum("total_amount")}, 0) AS amount_total
    FROM (SELECT unnest({list(reconciliation.OUTCOMES)}) AS outcome)
    LEFT JOIN classified USING (outcome) GROUP BY outcome"""


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's unusable, replayed, conflicting, late and in-order CDC records."""

    def audit_feed(name: str) -> DataFrame:
        changes = dataset(spark, data_dir, name)
        health_metrics = compute_feed_health(
            changes, CHANGE_FEEDS[name], "delivery", ["file_name", "landed_at"]
        )
        return health_metrics.select(lit(name).alias("feed"), "*")

    return union_by_name(run_concurrently(spark, audit_feed, CHANGE_FEEDS))


CHANGE_FEED_AUDIT_SQL = " UNION ALL ".join(f"""SELECT '{name}' AS feed, delivery,
        count(*) FILTER (class = 1) AS unusable, count(*) FILTER (class = 2) AS replayed,
        count(*) FILTER (class = 3) AS conflicting, count(*) FILTER (class = 4) AS late,
        count(*) FILTER (class = 5) AS in_order
    FROM (
        SELECT delivery, CASE
            WHEN id IS NULL OR seq IS NULL THEN 1
            WHEN record_id > min(record_id) OVER (
                PARTITION BY id, seq, operation, {", ".join(feed.values)}) THEN 2
            WHEN record_id > min(record_id) OVER (PARTITION BY id, seq) THEN 3
            WHEN seq < max(seq) OVER (PARTITION BY id ORDER BY record_id) THEN 4
            ELSE 5 END AS class
        FROM (SELECT *, {feed.keys[0]} AS id, {feed.sequence} AS seq FROM {name}))
    GROUP BY delivery""" for name, feed in CHANGE_FEEDS.items())


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed and paid amounts for each transaction."""
    sales = clean_sales(dataset(spark, data_dir, "order_feed"))
    return reconciliation.reconcile_payments(
        sales, dataset(spark, data_dir, "payments")
    )


PAYMENT_RECONCILIATION_SQL = f"""
    WITH bills AS (
        SELECT transaction_id, count(*) AS lines, ({exact_sum("coalesce(total_amount, 0)")}
            - {exact_sum("coalesce(discount_amount, 0)")})::decimal(20,2) AS billed
        FROM ({CLEAN_SALES}) WHERE transaction_id IS NOT NULL GROUP BY ALL),
    receipts AS (
        SELECT DISTINCT transaction_id, coalesce(amount, 0)::decimal(20,2) AS paid FROM payments)
    SELECT transaction_id, coalesce(lines, 0) AS line_count, billed, paid, CASE
        WHEN billed IS NULL THEN 'no_order' WHEN paid IS NULL THEN 'no_payment'
        WHEN paid = billed THEN 'matched' WHEN paid < billed THEN 'underpaid'
        ELSE 'overpaid' END AS status
    FROM bills FULL JOIN receipts USING (transaction_id)"""


def returns_against_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no return predates its sale or exceeds the quantity or amount sold."""
    return reconciliation.returns_against_sales(
        dataset(spark, data_dir, "stage_returns"),
        dataset(spark, data_dir, "stage_sales"),
    )


RETURNS_AGAINST_SALES_SQL = """
    WITH back AS (
        SELECT order_id, sum(quantity)::bigint AS returned_units, min(return_date) AS returned_on,
            sum(return_amount)::decimal(20,2) AS refunded
        FROM (SELECT DISTINCT * FROM stage_returns) WHERE order_id IS NOT NULL GROUP BY ALL),
    sold AS (
        SELECT order_id, sum(quantity)::bigint AS sold_units, min(order_date) AS sold_on,
            sum(quantity * unit_price::decimal(20,2))::decimal(20,2) AS revenue
        FROM (SELECT DISTINCT * FROM stage_sales) GROUP BY ALL)
    SELECT order_id, returned_units, refunded, sold_units, revenue, CASE
        WHEN sold.order_id IS NULL THEN 'no_sale' WHEN returned_on < sold_on THEN 'before_sale'
        WHEN returned_units > sold_units THEN 'too_many_units'
        WHEN refunded > revenue THEN 'over_refunded' ELSE 'ok' END AS status
    FROM back LEFT JOIN sold USING (order_id)"""
