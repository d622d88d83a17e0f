"""Gold tables built from the sales and payment streams: totals, hourly revenue and paid sales.

Each function processes the new records in its source tables, stops, and returns the updated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, window, zeroifnull

from lakewright.functions.money import money_or_zero, money_sum
from lakewright.functions.parsing import parse_date
from lakewright.retail import SALE_COLUMNS, SALE_EXPECTATIONS
from lakewright.streaming.distinct import deduplicate_stream
from lakewright.streaming.joins import StreamJoin
from lakewright.streaming.totals import RunningTotals
from lakewright.tables.lakehouse import Lakehouse

PAYMENT_DAYS = 7


def customer_totals(lake: Lakehouse, sales_table: str) -> DataFrame:
    """Update ``gold.customer_totals`` with deduplicated line, unit and sales totals per customer."""

    def aggregate_by_customer(sales_df: DataFrame) -> DataFrame:
        return sales_df.groupBy("customer_id").agg(
            count("*").alias("line_count"),
            zeroifnull(F.sum("quantity")).alias("units"),
            money_or_zero(money_sum("total_amount")).alias("total_sales"),
        )

    totals = RunningTotals(
        lake, "gold.customer_totals", ["customer_id"], aggregate_by_customer
    )
    totals.catch_up(
        deduplicate_stream(
            _read_valid_sales(lake, sales_table).filter("customer_id IS NOT NULL")
        )
    )
    return totals.read()


def hourly_takings(lake: Lakehouse, payments_table: str) -> DataFrame:
    """Update ``gold.hourly_takings`` with deduplicated payment totals per store and clock hour.

    No watermark is used because payments can arrive weeks late and must still update their window.
    """

    def aggregate_by_store_hour(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("store_key", window("paid_at", "1 hour"))
            .agg(
                count("*").alias("payment_count"),
                money_or_zero(F.sum("amount")).alias("amount_total"),
            )
            .selectExpr(
                "store_key",
                "window.start AS hour_start",
                "payment_count",
                "amount_total",
            )
        )

    events_df = lake.read_stream(payments_table)
    totals = RunningTotals(
        lake,
        "gold.hourly_takings",
        ["store_key", "hour_start"],
        aggregate_by_store_hour,
    )
    payments_df = deduplicate_stream(
        events_df.select("transaction_id", "store_key", "paid_at", "amount")
    )
    totals.catch_up(payments_df)
    return totals.read()


def paid_sales(lake: Lakehouse, sales_table: str, payments_table: str) -> DataFrame:
    """Update ``gold.paid_sales`` with the distinct sales paid within a week of their order date."""
    days_to_pay = datediff(col("paid_at").cast("date"), parse_date("order_date"))
    stream_join = StreamJoin(
        lake,
        "gold.paid_sales",
        key="transaction_id",
        condition=days_to_pay.between(0, PAYMENT_DAYS - 1),
        output=[
            "order_id",
            "transaction_id",
            "product_id",
            "total_amount",
            "paid_at",
            "payment_method",
        ],
    )
    payments_df = lake.read_stream(payments_table)
    stream_join.catch_up(
        _read_valid_sales(lake, sales_table),
        payments_df.select("transaction_id", "paid_at", "payment_method"),
    )
    return stream_join.read()


def _read_valid_sales(lake: Lakehouse, sales_table: str) -> DataFrame:
    return SALE_EXPECTATIONS.split(lake.read_stream(sales_table)).kept.select(
        *SALE_COLUMNS
    )
