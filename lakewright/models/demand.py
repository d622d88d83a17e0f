"""Forecast daily unit sales per store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    zeroifnull,
)

from lakewright.scratch import materialize

# Half-life of the exponential decay that weights a store's share of sales towards recent days.
SHARE_HALF_LIFE_DAYS = 365
REGULARIZATION = 1e-4


def daily_units(sales: DataFrame) -> DataFrame:
    """Return total ``units`` for each ``store_key`` and ``sales_day`` with at least one sale."""
    grouped = sales.groupBy("store_key", col("order_date").alias("sales_day"))
    return grouped.agg(zeroifnull(F.sum("quantity")).alias("units"))


def forecast_units(
    sales: DataFrame,
    stores: DataFrame,
    start_date: date,
    end_date: date,
    horizon_days: int,
) -> DataFrame:
    """Return ``forecast_units`` per store for each of the ``horizon_days`` after ``end_date``.

    Only sales from ``start_date`` through ``end_date`` are used. Store-level daily sales are too
    noisy to show seasonality, so trend, month and weekday effects are fitted to the chain-wide daily
    total, which is then allocated by each store's recency-weighted share. The target is square-root
    transformed to stabilise the variance across high- and low-volume days.
    """
    spark = sales.sparkSession
    history = materialize(
        daily_units(sales.filter(col("order_date").between(start_date, end_date))).join(
            stores, "store_key", "left_semi"
        )
    )
    decay = F.pow(0.5, datediff(lit(end_date), "sales_day") / SHARE_HALF_LIFE_DAYS)
    weight = greatest(F.sum(col("units") * decay), lit(0.0)).alias("weight")
    store_weights = history.groupBy("store_key").agg(weight)
    total_weight = store_weights.agg(F.sum("weight")).collect()[0][0]
    forecast_dates = _explode_date_range(
        end_date + timedelta(days=1), end_date + timedelta(days=horizon_days)
    )
    if not total_weight:
        return stores.select(
            "store_key", forecast_dates, lit(0.0).alias("forecast_units")
        )

    chain_totals = history.groupBy("sales_day").agg(F.sum("units").alias("units"))
    training_df = (
        spark.range(0, 1, 1, 1)
        .select(_explode_date_range(start_date, end_date))
        .join(chain_totals, "sales_day", "left")
        .select("sales_day", sqrt(greatest("units", lit(0))).alias("label"))
    )
    regression = LinearRegression(solver="normal", regParam=REGULARIZATION)
    model = regression.fit(
        materialize(training_df).withColumn("features", _features(end_date))
    )
    # Correct the back-transformation bias: E[X^2] = E[X]^2 + Var(X).
    chain_units = greatest("prediction", lit(0.0)) ** 2 + model.summary.meanSquaredError

    shares = store_weights.withColumn("share", col("weight") / total_weight)
    future_df = stores.join(shares, "store_key", "left").select(
        "store_key", "share", forecast_dates
    )
    return model.transform(
        future_df.withColumn("features", _features(end_date))
    ).select(
        "store_key",
        "sales_day",
        (zeroifnull("share") * chain_units).alias("forecast_units"),
    )


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(sequence(lit(start_date), lit(end_date))).alias("sales_day")


def _features(reference_date: date) -> Column:
    day = col("sales_day")
    trend = datediff(day, lit(reference_date)) / 365
    months = [(F.month(day) == month).cast("double") for month in range(1, 13)]
    weekdays = [(F.weekday(day) == weekday).cast("double") for weekday in range(7)]
    return array_to_vector(array(trend, *months, *weekdays))
