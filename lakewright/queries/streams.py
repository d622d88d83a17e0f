"""Streaming table queries. Each processes its input in two runs, with a restart in between."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.cdc import build_scd2_table
from lakewright.operators.quality import Expectations
from lakewright.operators.rows import split_rows
from lakewright.plans import live_sales, medallion_stream
from lakewright.queries.datasets import (
    FIRST_RUN_LAST_DELIVERY,
    dataset,
    stage_feed_files,
    split_into_runs,
)
from lakewright.queries.shared_sql import (
    ALL_SALES,
    CLEAN_SALES,
    CURRENT_PRODUCTS,
    CUSTOMER_DETAILS_SQL,
    exact_sum,
    strict_cast_sql,
)
from lakewright.retail import (
    CUSTOMER_CHANGES,
    SALE_COLUMNS,
    SALE_EXPECTATIONS,
    SALE_SCHEMA,
)
from lakewright.sources.files import stream_csv
from lakewright.streaming.expectations import ValidatedTable
from lakewright.streaming.runner import append_stream
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table

STRICT_SALE_RULES = Expectations(
    {
        **SALE_EXPECTATIONS.rules,
        "positive_quantity": "quantity > 0",
        "discount_within_total": "discount_amount <= total_amount",
    }
)


def _run_after_each_load(
    spark: SparkSession,
    loads: Mapping[str, Iterable[DataFrame]],
    job: Callable[[Lakehouse], DataFrame],
) -> DataFrame:
    """Append each table's next batch, run the job, and repeat. Return the job's last result."""
    lake = Lakehouse.sandbox(spark)
    for batches in zip(*loads.values()):
        for table_name, batch in zip(loads, batches):
            Table(lake, table_name).append(batch)
        result = job(lake)
    return result


def sales_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally stream a CSV folder into a table in three runs, the last with no new files."""
    lake = Lakehouse.sandbox(spark)
    files = stage_feed_files(spark, data_dir, "order_feed")
    stream = stream_csv(spark, files.folder(), SALE_SCHEMA, **files.options)
    for last_delivery in (FIRST_RUN_LAST_DELIVERY, None, None):
        files.deliver(last_delivery)
        bronze_sales = append_stream(lake, "bronze.sales", stream)
    return bronze_sales.select(*SALE_COLUMNS)


SALES_STREAM_TO_TABLE_SQL = ALL_SALES


def silver_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales with a null order id and deduplicate the rest, however late duplicates arrive."""
    loads = {"bronze.sales": split_into_runs(dataset(spark, data_dir, "order_feed"))}
    return _run_after_each_load(spark, loads, medallion_stream.refine_sales)


SILVER_SALES_STREAM_SQL = CLEAN_SALES


def product_scd1_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 1 products from a CDC stream with deletes, replays and late changes."""
    loads = {
        "bronze.products": split_into_runs(dataset(spark, data_dir, "product_feed"))
    }
    return _run_after_each_load(spark, loads, medallion_stream.refine_products)


PRODUCT_SCD1_STREAM_SQL = CURRENT_PRODUCTS


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 customer history from the full CDC feed in one batch."""
    return build_scd2_table(dataset(spark, data_dir, "customer_feed"), CUSTOMER_CHANGES)


CUSTOMER_HISTORY_BACKFILL_SQL = f"""
    WITH changes AS (
        SELECT * FROM customer_feed WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id, sequence_num))
    SELECT customer_id, {CUSTOMER_DETAILS_SQL}, changed_at, sequence_num AS valid_from,
        lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS valid_to
    FROM changes QUALIFY operation IS DISTINCT FROM 'DELETE'"""


def customer_scd2_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 customer history from a CDC stream."""
    loads = {
        "bronze.customers": split_into_runs(dataset(spark, data_dir, "customer_feed"))
    }
    return _run_after_each_load(spark, loads, medallion_stream.refine_customers)


CUSTOMER_SCD2_STREAM_SQL = CUSTOMER_HISTORY_BACKFILL_SQL


def sales_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sales stream against three rules, and count passes and failures per delivery."""

    def validate_sales(lake: Lakehouse) -> DataFrame:
        table = ValidatedTable(
            lake, "silver.sales", STRICT_SALE_RULES, count_per=["delivery"]
        )
        table.catch_up(lake.read_stream("bronze.sales"))
        return table.metrics()

    loads = {"bronze.sales": split_into_runs(dataset(spark, data_dir, "order_feed"))}
    return _run_after_each_load(spark, loads, validate_sales)


SALES_EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT delivery, '{name}' AS rule_name, count(*) FILTER ({rule}) AS passed_rows,
        count(*) FILTER (({rule}) IS NOT TRUE) AS failed_rows,
        count(*) FILTER (({STRICT_SALE_RULES.all_met}) IS NOT TRUE) AS dropped_rows
    FROM order_feed GROUP BY delivery"""
    for name, rule in STRICT_SALE_RULES.rules.items()
)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of deduplicated sales per customer."""
    loads = {"bronze.sales": split_into_runs(dataset(spark, data_dir, "order_feed"))}
    return _run_after_each_load(
        spark, loads, lambda lake: live_sales.customer_totals(lake, *loads)
    )


STREAM_CUSTOMER_TOTALS_SQL = f"""
    SELECT customer_id, count(*) AS line_count, coalesce(sum(quantity), 0)::bigint AS units,
        coalesce({exact_sum("total_amount")}, 0) AS total_sales
    FROM ({CLEAN_SALES}) WHERE customer_id IS NOT NULL GROUP BY ALL"""


def stream_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by store and hour. Non-card payments arrive late and update their windows."""
    payments = dataset(spark, data_dir, "payments")
    loads = {"bronze.payments": split_rows(payments, "card_number IS NOT NULL")}
    return _run_after_each_load(
        spark, loads, lambda lake: live_sales.hourly_takings(lake, *loads)
    )


STREAM_PAYMENT_WINDOWS_SQL = """
    SELECT store_key, date_trunc('hour', paid_at) AS hour_start, count(*) AS payment_count,
        coalesce(sum(amount), 0)::decimal(20,2) AS amount_total
    FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL"""


def stream_sales_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sales and payment streams. Card payments load first, so either side can be late."""
    payments = dataset(spark, data_dir, "payments")
    loads = {
        "bronze.sales": split_into_runs(dataset(spark, data_dir, "order_feed")),
        "bronze.payments": split_rows(payments, "card_number IS NOT NULL"),
    }
    return _run_after_each_load(
        spark, loads, lambda lake: live_sales.paid_sales(lake, *loads)
    )


STREAM_SALES_PAYMENT_JOIN_SQL = f"""
    SELECT order_id, transaction_id, product_id, total_amount, paid_at, payment_method
    FROM (SELECT *, {strict_cast_sql("order_date", "date")} AS order_day FROM ({CLEAN_SALES}))
    JOIN (SELECT DISTINCT * FROM payments) USING (transaction_id)
    WHERE paid_at >= order_day AND paid_at < order_day + INTERVAL 7 DAYS"""
