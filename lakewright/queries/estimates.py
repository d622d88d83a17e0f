"""Approximate counts and percentiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from lakewright.functions.dates import month_start
from lakewright.operators import sketches
from lakewright.queries.datasets import dataset
from lakewright.retail import deduplicate_payments
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table

PERCENTILES = (50, 90, 99)
HOT_KEY_THRESHOLD = 0.01


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store by month, year and overall from stored HLL sketches."""
    sales = dataset(spark, data_dir, "stage_sales")
    month = month_start(col("order_date")).alias("month")
    visits = sales.select("store_key", month, "customer_key").dropna()
    sketch_table = Table(Lakehouse.sandbox(spark), "gold.monthly_customer_summaries")
    sketch_table.replace(
        sketches.build_hll_sketches(visits, ["store_key", "month"], "customer_key")
    )

    periods = expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    period_sketches = sketch_table.read().withColumn("period", explode(periods))
    return sketches.estimate_distinct_counts(
        period_sketches, ["store_key", "period"], "customer_estimate"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each store's payment amounts."""
    payments = deduplicate_payments(
        dataset(spark, data_dir, "payments"), "store_key", "amount"
    )
    return sketches.estimate_percentiles(
        payments, ["store_key"], "amount", PERCENTILES
    ).selectExpr(
        "store_key",
        "percentile",
        "value_count AS payment_count",
        "estimate AS amount_estimate",
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product and customer IDs that appear in at least 1% of the sales feed's rows."""
    feed = dataset(spark, data_dir, "order_feed")
    return sketches.find_frequent_values(
        feed, ["product_id", "customer_id"], HOT_KEY_THRESHOLD
    )
