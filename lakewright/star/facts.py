"""Builders for the sales, returns and inventory facts."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bround,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from lakewright.functions.dates import date_key, month_start
from lakewright.functions.money import MONEY_TYPE
from lakewright.operators.lookups import join_dimension
from lakewright.session import parallelism

# The expected price range is 1.3 to 2.0 times the unit cost, inclusive.
MARKUP_BAND = (Decimal("1.3"), Decimal("2.0"))
SNAPSHOT_MONTHS = 6
STORES_PER_BLOCK = 1000

STOCK_KEY = ["snapshot_date", "product_key", "store_key"]


def revenue() -> Column:
    """Compute an order line's revenue as an exact decimal."""
    return (col("quantity") * col("unit_price")).cast(MONEY_TYPE)


def build_sales_facts(lines: DataFrame) -> DataFrame:
    """Add ``date_key`` and ``revenue`` to order lines."""
    return lines.withColumns(
        {"date_key": date_key(col("order_date")), "revenue": revenue()}
    )


def enrich_sales(
    lines: DataFrame, products: DataFrame, customers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build sales facts with category, unit cost, segment, channel and a ``price_in_band`` flag.

    Order lines with a null or unmatched join key are retained.
    """
    dimensions = {
        "product_key": products.select("product_key", "category", "unit_cost"),
        "customer_key": customers.select("customer_key", "segment"),
        "store_key": stores.select("store_key", "channel"),
    }
    facts_df = build_sales_facts(lines)
    for join_key, dimension_df in dimensions.items():
        facts_df = join_dimension(facts_df, dimension_df, [join_key], keyed_like=lines)
    min_price, max_price = (
        bround(col("unit_cost") * markup, 2) for markup in MARKUP_BAND
    )
    return facts_df.withColumn(
        "price_in_band", col("unit_price").between(min_price, max_price)
    )


def aggregate_stock_counts(stock_counts: DataFrame) -> DataFrame:
    """Return each measure's maximum (default 0) per stock key, dropping keys containing nulls."""
    return (
        stock_counts.dropna(subset=STOCK_KEY)
        .groupBy(*STOCK_KEY)
        .agg(
            zeroifnull(F.max("stock_on_hand")).alias("stock_on_hand"),
            zeroifnull(F.max("stock_received")).alias("stock_received"),
        )
    )


def build_snapshot_grid(
    products: DataFrame, stores: DataFrame, end: date, months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Cross join products, stores and the last ``months`` month start dates up to ``end``."""
    return (
        _cross_join_products_stores(products, stores)
        .withColumn("snapshot_date", explode(_recent_month_starts(end, months)))
        .withColumn("snapshot_date_key", date_key(col("snapshot_date")))
    )


def build_inventory_snapshot(
    products: DataFrame,
    stores: DataFrame,
    stock_counts: DataFrame,
    end: date,
    months: int = SNAPSHOT_MONTHS,
) -> DataFrame:
    """Return stock levels for every row of :func:`build_snapshot_grid`, or 0 if not ``counted``."""
    in_period = array_contains(_recent_month_starts(end, months), col("snapshot_date"))
    return (
        build_snapshot_grid(products, stores, end, months)
        .join(aggregate_stock_counts(stock_counts.filter(in_period)), STOCK_KEY, "left")
        .select(
            "snapshot_date_key",
            "product_key",
            "store_key",
            zeroifnull("stock_on_hand").alias("stock_on_hand"),
            zeroifnull("stock_received").alias("stock_received"),
            isnotnull("stock_on_hand").alias("counted"),
        )
    )


def _recent_month_starts(end: date, months: int) -> Column:
    return array(
        *[add_months(month_start(lit(end)), -offset) for offset in range(months)]
    )


def _cross_join_products_stores(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the Cartesian product of product keys and store keys.

    Store keys are collected into blocks of bounded size. Every product is joined to each block on
    a salted key, and the block is then exploded. Products are repartitioned first to distribute
    the fan-out across the cluster.
    """
    num_blocks = max(math.ceil(stores.count() / STORES_PER_BLOCK), 1)
    num_partitions = parallelism(products.sparkSession)
    store_blocks_df = (
        stores.groupBy(pmod(F.hash("store_key"), lit(num_blocks)).alias("block"))
        .agg(collect_list("store_key").alias("store_keys"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_partitions - 1))))
    )
    return (
        products.select("product_key")
        .repartition(num_partitions, "product_key")
        .withColumn("lane", pmod(F.hash("product_key"), lit(num_partitions)))
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .join(store_blocks_df, ["block", "lane"])
        .select("product_key", explode("store_keys").alias("store_key"))
    )
