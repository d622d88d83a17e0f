"""Time travel queries: read, diff, restore and expire table versions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lakewright.functions.money import money_sum
from lakewright.operators.cdc import ChangeFeed
from lakewright.operators.rows import union_by_name
from lakewright.queries.datasets import (
    FIRST_RUN_LAST_DELIVERY,
    dataset,
    split_into_runs,
)
from lakewright.queries.shared_sql import CUSTOMER_DETAILS_SQL, exact_sum
from lakewright.retail import (
    CUSTOMER_CHANGES,
    CUSTOMER_DETAILS,
    PRODUCT_CHANGES,
    SALE_COLUMNS,
)
from lakewright.tables.changes import delete_where
from lakewright.tables.history import KeyedHistory
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.versioned import VersionedTable

EARLIER_VERSION = 3
AS_OF_TIMESTAMPS = (datetime(2024, 3, 1), datetime(2025, 1, 1), datetime(2026, 1, 3))


def _history(
    spark: SparkSession, data_dir: str, name: str, feed: ChangeFeed
) -> KeyedHistory:
    history = KeyedHistory(
        Lakehouse.sandbox(spark), f"silver.{name}_history", feed.keys
    )
    history.load_changes(dataset(spark, data_dir, name), feed, "delivery", "landed_at")
    return history


def _build_customer_history(spark: SparkSession, data_dir: str) -> KeyedHistory:
    feed = replace(CUSTOMER_CHANGES, values=CUSTOMER_DETAILS)
    return _history(spark, data_dir, "customer_feed", feed)


def _get_earlier_version(history: KeyedHistory) -> int:
    return min(EARLIER_VERSION, history.log.latest().version_no)


def _versions_sql(name: str) -> str:
    return f"""
        SELECT delivery AS version_no, max(max(landed_at)) OVER in_turn AS committed_at,
            lag(delivery) OVER in_turn AS previous_no, lead(delivery) OVER in_turn AS next_no
        FROM {name} GROUP BY delivery WINDOW in_turn AS (ORDER BY delivery)"""


def _snapshots_sql(name: str, feed: ChangeFeed, versions_sql: str) -> str:
    """Build SQL for a full table snapshot at each ``version_no`` selected by ``versions_sql``."""
    key = feed.keys[0]
    return f"""
        SELECT version_no, {key}, {", ".join(feed.values)}
        FROM {name} JOIN ({versions_sql}) ON delivery <= version_no
        WHERE {key} IS NOT NULL AND {feed.sequence} IS NOT NULL
        QUALIFY operation IS DISTINCT FROM 'DELETE' AND row_number() OVER (
            PARTITION BY version_no, {key} ORDER BY {feed.sequence} DESC, record_id DESC) = 1"""


def _customer_snapshots_sql(versions_sql: str) -> str:
    snapshots_sql = _snapshots_sql("customer_feed", CUSTOMER_CHANGES, versions_sql)
    return f"SELECT *, [{CUSTOMER_DETAILS_SQL}] AS details FROM ({snapshots_sql})"


CUSTOMER_VERSIONS_SQL = _versions_sql("customer_feed")


def table_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table as of version 3."""
    history = _build_customer_history(spark, data_dir)
    return history.as_of_version(_get_earlier_version(history))


EARLIER_CUSTOMERS_SQL = _customer_snapshots_sql(
    f"SELECT {EARLIER_VERSION} AS version_no"
)
TABLE_AS_OF_VERSION_SQL = (
    f"SELECT customer_id, {CUSTOMER_DETAILS_SQL} FROM ({EARLIER_CUSTOMERS_SQL})"
)


def table_as_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product table as of three timestamps."""
    history = _history(spark, data_dir, "product_feed", PRODUCT_CHANGES)
    return union_by_name(
        history.as_of_time(timestamp).select(
            lit(timestamp.isoformat()).cast("timestamp_ntz").alias("as_of"),
            lit(history.log.at_time(timestamp).version_no).alias("version_no"),
            "*",
        )
        for timestamp in AS_OF_TIMESTAMPS
    )


TABLE_AS_OF_TIMESTAMP_SQL = f"""
    WITH versions AS ({_versions_sql("product_feed")}),
    reads AS (
        SELECT as_of, max(version_no) AS version_no
        FROM (SELECT unnest({[str(timestamp) for timestamp in AS_OF_TIMESTAMPS]})::timestamp AS as_of)
        JOIN versions ON committed_at <= as_of GROUP BY as_of)
    SELECT * FROM reads
    JOIN ({_snapshots_sql("product_feed", PRODUCT_CHANGES, "FROM versions")}) USING (version_no)"""


def table_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer table's versions with their inserted, updated and deleted row counts."""
    return _build_customer_history(spark, data_dir).change_counts().drop("operation")


TABLE_CHANGE_HISTORY_SQL = f"""
    WITH versions AS ({CUSTOMER_VERSIONS_SQL}),
    snapshots AS ({_customer_snapshots_sql("FROM versions")}),
    earlier AS (
        SELECT next_no AS version_no, customer_id, details AS was
        FROM snapshots JOIN versions USING (version_no)),
    pairs AS (FROM snapshots FULL JOIN earlier USING (version_no, customer_id))
    SELECT version_no, committed_at, count(details) FILTER (was IS NULL) AS inserted_rows,
        count(details) FILTER (was IS NOT NULL AND details IS DISTINCT FROM was) AS updated_rows,
        count(was) FILTER (details IS NULL) AS deleted_rows, count(details) AS row_count
    FROM versions LEFT JOIN pairs USING (version_no) GROUP BY ALL"""


def table_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that differ between version 3 and the current version."""
    history = _build_customer_history(spark, data_dir)
    diff_columns = [
        col(side)[name].alias(name.replace("customer", side))
        for side in ("old", "new")
        for name in CUSTOMER_DETAILS
    ]
    return history.diff(_get_earlier_version(history)).select(
        "customer_id", "change_type", *diff_columns
    )


TABLE_VERSION_DIFF_SQL = f"""
    SELECT customer_id, CASE WHEN o.details IS NULL THEN 'inserted'
            WHEN n.details IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
        o.customer_name AS old_name, o.customer_email AS old_email,
        o.customer_city AS old_city, o.customer_state AS old_state,
        n.customer_name AS new_name, n.customer_email AS new_email,
        n.customer_city AS new_city, n.customer_state AS new_state
    FROM ({EARLIER_CUSTOMERS_SQL}) o
    FULL JOIN ({_customer_snapshots_sql("SELECT max(delivery) AS version_no FROM customer_feed")}) n
        USING (customer_id)
    WHERE o.details IS DISTINCT FROM n.details"""


def table_delete_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all customers, then restore the table to version 3."""
    history = _build_customer_history(spark, data_dir)
    restore_version = _get_earlier_version(history)
    history.delete_where()
    history.restore(restore_version)
    return history.read().withColumn(
        "current_version", lit(history.log.latest().version_no)
    )


TABLE_DELETE_RESTORE_SQL = f"""
    SELECT *, (SELECT max(delivery) + 2 FROM customer_feed) AS current_version
    FROM ({TABLE_AS_OF_VERSION_SQL})"""


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire customer rows superseded over a week before the latest commit and return the rest."""
    history = _build_customer_history(spark, data_dir)
    history.expire(now=history.log.latest().committed_at)
    return history.row_versions()


EXPIRE_HISTORY_SQL = f"""
    WITH versions AS ({CUSTOMER_VERSIONS_SQL}),
    marked AS (
        SELECT *, (lag(version_no) OVER own IS DISTINCT FROM previous_no
            OR lag(details) OVER own IS DISTINCT FROM details)::int AS starts_run
        FROM ({_customer_snapshots_sql("FROM versions")}) JOIN versions USING (version_no)
        WINDOW own AS (PARTITION BY customer_id ORDER BY version_no)),
    runs AS (
        SELECT customer_id, {CUSTOMER_DETAILS_SQL}, run_no, min(version_no) AS from_version,
            last(next_no ORDER BY version_no) AS to_version
        FROM (
            SELECT *, sum(starts_run) OVER (PARTITION BY customer_id ORDER BY version_no) AS run_no
            FROM marked)
        GROUP BY ALL)
    SELECT runs.* EXCLUDE (run_no) FROM runs LEFT JOIN versions ON version_no = to_version
    WHERE to_version IS NULL
        OR committed_at > (SELECT max(committed_at) FROM versions) - INTERVAL 168 HOURS"""


def sales_version_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales in two batches, delete refunds, roll back the delete, and total each version."""
    table = VersionedTable(Lakehouse.sandbox(spark), "silver.sales")
    for batch_df in split_into_runs(dataset(spark, data_dir, "order_feed")):
        table.append(batch_df.select(*SALE_COLUMNS))
    version_before_delete = table.log.latest().version_no
    if not delete_where(table, "quantity < 0"):
        table.note("delete")
    table.restore(version_before_delete)
    return union_by_name(
        table.as_of_version(version.version_no).agg(
            lit(version.version_no).alias("version_no"),
            lit(version.operation).alias("operation"),
            count("*").alias("row_count"),
            money_sum("total_amount").alias("amount_total"),
        )
        for version in table.log.entries()
    )


SALES_VERSION_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT {version_no} AS version_no, '{operation}' AS operation, count(*) AS row_count,
        {exact_sum("total_amount")} AS amount_total FROM order_feed WHERE {row_filter}"""
    for version_no, operation, row_filter in (
        (1, "append", f"delivery <= {FIRST_RUN_LAST_DELIVERY}"),
        (2, "append", "true"),
        (3, "delete", "(quantity < 0) IS NOT TRUE"),
        (4, "restore 2", "true"),
    )
)
