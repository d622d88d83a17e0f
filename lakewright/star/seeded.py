"""Generate reproducible synthetic star schema data for demos and load tests.

The generators start from real keys, so the output has the size and skew of the real tables but none
of their confidential attributes. Categories, brands and channels are resampled from existing values.
Apart from those candidate sets, each value depends only on the seed and its row.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, desc, isnotnull, least, lit

from lakewright.functions.dates import date_key
from lakewright.functions.draws import KeyedRandom
from lakewright.operators.lookups import join_dimension
from lakewright.operators.sampling import exact_sample
from lakewright.star.facts import MARKUP_BAND, revenue, build_sales_facts

DEFAULT_SEED = 42
MAX_LABELS = 50

# Sampling parameters: candidate values, probabilities and inclusive ranges.
SEGMENTS = {"Consumer": 0.6, "Small Business": 0.3, "Enterprise": 0.1}
REGIONS = ("North America", "Europe", "APAC", "LATAM")
RETURN_REASONS = (
    "Defective",
    "Wrong Item",
    "No Longer Needed",
    "Better Price Found",
    "Damaged in Transit",
)
RETURN_RATE = Fraction(8, 100)
UNIT_COST_RANGE = (5, 500)
UNITS_SOLD_RANGE = (1, 5)
UNITS_RETURNED_RANGE = (1, 3)
STOCK_ON_HAND_RANGE = (0, 499)
STOCK_RECEIVED_RANGE = (0, 199)


def generate_customers(
    customers: DataFrame,
    min_signup_date: date,
    max_signup_date: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a segment, region and signup date for each ``customer_key``."""
    rng = KeyedRandom(seed, ["customer_key"])
    return customers.select(
        "customer_key",
        rng.weighted_choice("segment", SEGMENTS).alias("segment"),
        rng.choice("region", REGIONS).alias("region"),
        rng.day("signup_date", min_signup_date, max_signup_date).alias("signup_date"),
    )


def _sample_frequent_label(df: DataFrame, column: str, rng: KeyedRandom) -> Column:
    """Sample uniformly from the column's most frequent labels, or return null if it has none."""
    counts_df = df.filter(isnotnull(column)).groupBy(column).count()
    labels = sorted(
        row[0] for row in counts_df.orderBy(desc("count"), column).take(MAX_LABELS)
    )
    return (rng.choice(column, labels) if labels else lit(None).cast("string")).alias(
        column
    )


def generate_products(products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a category, brand and unit cost for each ``product_key``."""
    rng = KeyedRandom(seed, ["product_key"])
    return products.select(
        "product_key",
        _sample_frequent_label(products, "category", rng),
        _sample_frequent_label(products, "brand", rng),
        rng.uniform("unit_cost", *UNIT_COST_RANGE)
        .cast("decimal(10,2)")
        .alias("unit_cost"),
    )


def generate_stores(stores: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a region and channel for each ``store_key``."""
    rng = KeyedRandom(seed, ["store_key"])
    return stores.select(
        "store_key",
        rng.choice("store_region", REGIONS).alias("region"),
        _sample_frequent_label(stores, "channel", rng),
    )


def generate_sales(
    order_lines: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate sales facts with a random quantity and a random markup on the product's unit cost.

    Order lines with no matching product get a null price.
    """
    key_columns = ["order_id", "order_date", "product_key", "customer_key", "store_key"]
    rng = KeyedRandom(seed, key_columns)
    markup = rng.uniform("markup", *map(float, MARKUP_BAND)).cast("decimal(7,6)")
    priced_df = join_dimension(
        order_lines, products.select("product_key", "unit_cost"), ["product_key"]
    ).select(
        *key_columns,
        rng.integer("quantity", *UNITS_SOLD_RANGE).alias("quantity"),
        bround(col("unit_cost") * markup, 2).cast("decimal(11,2)").alias("unit_price"),
    )
    return build_sales_facts(priced_df)


def generate_returns(order_lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate same-day returns for exactly 8% of the distinct order lines that have no nulls."""
    rng = KeyedRandom(seed, order_lines.columns)
    returned_units = least(
        "quantity", rng.integer("returned_units", *UNITS_RETURNED_RANGE)
    )
    return (
        exact_sample(order_lines.dropna().distinct(), RETURN_RATE, seed, "return_id")
        .withColumns(
            {"quantity": returned_units, "reason": rng.choice("reason", RETURN_REASONS)}
        )
        .select(
            "return_id",
            "order_id",
            date_key(col("order_date")).alias("date_key"),
            "product_key",
            "customer_key",
            "quantity",
            revenue().alias("return_amount"),
            col("reason").alias("return_reason"),
        )
    )


def generate_inventory(snapshot_grid: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate stock on hand and stock received for each snapshot date, product and store."""
    key_columns = ["snapshot_date_key", "product_key", "store_key"]
    rng = KeyedRandom(seed, key_columns)
    return snapshot_grid.select(
        *key_columns,
        rng.integer("stock_on_hand", *STOCK_ON_HAND_RANGE).alias("stock_on_hand"),
        rng.integer("stock_received", *STOCK_RECEIVED_RANGE).alias("stock_received"),
    )
