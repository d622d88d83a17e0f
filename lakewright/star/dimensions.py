"""Builders for the date, product, customer and store dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_sub,
    explode,
    format_string,
    lit,
    sequence,
)

from lakewright.functions.dates import calendar_columns
from lakewright.sqltext import col

ROLLING_DAYS = 730


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build the date dimension from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        *calendar_columns(date_add(lit(start_date), F.col("id").cast("int")))
    )


def build_rolling_date_dimension(
    facts: DataFrame, date_column: str, lookback_days: int = ROLLING_DAYS
) -> DataFrame:
    """Build a date dimension ending at the latest ``date_column`` value, empty if there is none."""
    end_date = F.max(col(date_column))
    date_range_df = facts.agg(
        sequence(date_sub(end_date, lookback_days), end_date).alias("days")
    )
    return date_range_df.select(explode("days").alias("day")).select(
        *calendar_columns(F.col("day"))
    )


def label_products(products: DataFrame) -> DataFrame:
    """Add ``sku`` and ``product_name``. Keys are zero-padded and never truncated."""
    sku = format_string("SKU-%04d", "product_key")
    product_name = concat_ws(" ", "brand", "category", sku)
    return products.withColumns({"sku": sku, "product_name": product_name})


def label_customers(customers: DataFrame) -> DataFrame:
    """Add ``customer_name``."""
    return customers.withColumn(
        "customer_name", format_string("Customer %04d", "customer_key")
    )


def label_stores(stores: DataFrame) -> DataFrame:
    """Add ``store_name``."""
    return stores.withColumn("store_name", format_string("Store %02d", "store_key"))
