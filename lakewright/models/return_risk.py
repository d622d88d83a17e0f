"""Predict the return probability of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewright.models import classifier
from lakewright.operators.lookups import join_dimension
from lakewright.scratch import materialize

# Numeric features are centred on a typical value, so missing values are imputed as that value.
RETURN_MODEL = classifier.Classifier(
    numbers=["ln(quantity / 3D)", "ln(unit_price / 100D)"],
    categories=["category", "channel"],
)


def label_order_lines(
    sales: DataFrame, returns: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add product attributes, store attributes and the ``returned`` label to dated order lines.

    The result is materialized because both training and scoring read it.
    """
    returned_orders = returns.select("order_id", lit(True).alias("returned")).distinct()
    dimensions_by_key = {
        "product_key": products.select("product_key", "category"),
        "store_key": stores.select("store_key", "channel"),
        "order_id": materialize(returned_orders),
    }
    order_lines = sales.dropna(subset=["order_id", "order_date"])
    for join_key, dimension in dimensions_by_key.items():
        order_lines = join_dimension(
            order_lines, dimension, [join_key], keyed_like=sales
        )
    output_cols = [
        "order_id",
        "order_date",
        "quantity",
        "unit_price",
        "category",
        "channel",
        "returned",
    ]
    return materialize(order_lines.select(*output_cols).fillna({"returned": False}))


def train(order_lines: DataFrame, model_path: str) -> None:
    """Train and save the model. Order lines must be old enough for their returns to be recorded."""
    RETURN_MODEL.train(order_lines, col("returned"), model_path)


def score(order_lines: DataFrame, model_path: str) -> DataFrame:
    """Return each order's label and the maximum ``return_chance`` across its lines."""
    scored = classifier.score(order_lines, model_path, "chance")
    return scored.groupBy("order_id", "returned").agg(
        F.max("chance").alias("return_chance")
    )
