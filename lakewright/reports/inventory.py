"""Inventory reports that compare stock counts with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from lakewright.functions.dates import month_start
from lakewright.operators.rows import union_by_name
from lakewright.star.facts import aggregate_stock_counts

INVENTORY_KEYS = ["product_key", "store_key"]


def sell_through(
    stock_counts: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the month's units sold over opening stock per snapshot date, store and category."""
    monthly_sales = sales.groupBy(
        *INVENTORY_KEYS, month_start(col("order_date")).alias("month")
    ).agg(F.sum("quantity").alias("sold"))
    opening_stock = F.sum("stock_on_hand")
    sold_units = zeroifnull(F.sum("sold"))
    return (
        aggregate_stock_counts(stock_counts)
        .withColumn("month", month_start(col("snapshot_date")))
        .join(monthly_sales, [*INVENTORY_KEYS, "month"], "left")
        .join(products, "product_key", "left")
        .groupBy("snapshot_date", "store_key", "category")
        .agg(
            count("*").alias("positions"),
            count_if(col("stock_on_hand") <= 0).alias("out_of_stock"),
            opening_stock.alias("opening_stock"),
            sold_units.alias("sold_units"),
            when(opening_stock > 0, sold_units / opening_stock).alias("sell_through"),
        )
    )


def roll_forward(stock_counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute book stock at each snapshot and its variance from the counted stock.

    Book stock is the first count plus receipts minus sales. It is floored at 0, and the floored
    value carries forward. That recurrence needs no loop: it equals the unadjusted running balance
    minus its most negative value to date. All windows share one shuffle, and each window partition
    holds at most two rows per calendar day.
    """
    daily_sales = (
        sales.dropna(subset=[*INVENTORY_KEYS, "order_date"])
        .groupBy(*INVENTORY_KEYS, col("order_date").alias("snapshot_date"))
        .agg(F.sum("quantity").alias("sold"))
    )
    # Stock is counted before the day's sales, so counts sort first.
    window = Window.partitionBy(*INVENTORY_KEYS).orderBy("snapshot_date", "is_sale")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_first = isnull("sold_before")
    sold_units = zeroifnull(col("sold_so_far") - col("sold_before"))
    net_receipts = col("stock_received") - sold_units
    movement = when(is_first, col("stock_on_hand")).otherwise(net_receipts)
    deficit = least(F.min(when(~is_first, col("balance"))).over(running_window), lit(0))
    return (
        union_by_name([aggregate_stock_counts(stock_counts), daily_sales])
        .withColumn("is_sale", isnull("stock_on_hand"))
        .withColumn("sold_so_far", zeroifnull(F.sum("sold").over(running_window)))
        .filter(~col("is_sale"))
        .withColumn("sold_before", lag("sold_so_far").over(window))
        .withColumn("balance", F.sum(movement).over(running_window))
        .withColumn("book_stock", col("balance") - deficit)
        .select(
            *INVENTORY_KEYS,
            "snapshot_date",
            col("stock_on_hand").alias("counted_stock"),
            col("stock_received").alias("receipts"),
            sold_units.alias("sold_units"),
            "book_stock",
            (col("stock_on_hand") - col("book_stock")).alias("stock_gap"),
        )
    )
