"""Queries that train models on historical data and score more recent data.

Each query's reference SQL covers all output columns except the prediction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from lakewright import scratch
from lakewright.models import demand, income, return_risk, segments
from lakewright.operators.rows import split_rows
from lakewright.queries.datasets import TRADING_PERIOD, dataset, load_datasets
from lakewright.queries.flows import CENSUS_ROWS_SQL, CENSUS_TYPES
from lakewright.session import run_concurrently
from lakewright.sources.files import read_files
from lakewright.sources.replay import FileReplay
from lakewright.sqltext import to_ddl

LAST_TRAINING_DELIVERY = 4
FIRST_SCORED_ORDER_DAY = date(2025, 7, 1)
LAST_TRAINING_SALES_DAY = date(2025, 11, 30)
FORECAST_DAYS = 31


def census_income_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a high-income classifier on the early census deliveries and score the later ones."""

    def read_census(lines: DataFrame) -> DataFrame:
        folder = FileReplay.of_lines(lines).deliver().folder("census")
        return (
            read_files(spark, folder, "csv", infer_types=False)
            .typed(to_ddl(CENSUS_TYPES))
            .rows()
        )

    census_lines = dataset(spark, data_dir, "landing_lines").filter(
        col("folder") == "census"
    )
    splits = split_rows(census_lines, col("delivery") <= LAST_TRAINING_DELIVERY)
    training_df, scoring_df = run_concurrently(spark, read_census, splits)
    model_path = f"{scratch.create_scratch_dir(spark)}/income"
    income.train(training_df, model_path)
    return income.score(scoring_df, model_path)


CENSUS_INCOME_MODEL_SQL = f"""
    SELECT DISTINCT respondent_id FROM ({CENSUS_ROWS_SQL})
    WHERE delivery > {LAST_TRAINING_DELIVERY} AND respondent_id IS NOT NULL"""


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical order lines and predict the return probability of recent ones."""
    dataset_names = ("stage_sales", "stage_returns", "stage_products", "stage_stores")
    labeled_df = return_risk.label_order_lines(
        *load_datasets(spark, data_dir, *dataset_names)
    )
    training_df, scoring_df = split_rows(
        labeled_df, col("order_date") < FIRST_SCORED_ORDER_DAY
    )
    model_path = f"{scratch.create_scratch_dir(spark)}/return_risk"
    return_risk.train(training_df, model_path)
    return return_risk.score(scoring_df, model_path)


RETURN_RISK_MODEL_SQL = f"""
    SELECT DISTINCT order_id, (order_id IN (SELECT order_id FROM stage_returns)) IS TRUE AS returned
    FROM stage_sales WHERE order_id IS NOT NULL AND order_date >= '{FIRST_SCORED_ORDER_DAY}'"""


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily unit sales for December 2025 and join the actuals."""
    sales, stores = load_datasets(spark, data_dir, "stage_sales", "stage_stores")
    forecast = demand.forecast_units(
        sales, stores, TRADING_PERIOD[0], LAST_TRAINING_SALES_DAY, FORECAST_DAYS
    )
    actuals = demand.daily_units(
        sales.filter(col("order_date") > LAST_TRAINING_SALES_DAY)
    )
    return forecast.join(actuals, ["store_key", "sales_day"], "left").select(
        "store_key",
        "sales_day",
        zeroifnull("units").alias("actual_units"),
        "forecast_units",
    )


DAILY_DEMAND_FORECAST_SQL = f"""
    SELECT store_key, sales_day, coalesce(sum(quantity), 0)::bigint AS actual_units
    FROM (SELECT store_key, DATE '{LAST_TRAINING_SALES_DAY}' + 1 + range::int AS sales_day
        FROM stage_stores, range({FORECAST_DAYS}))
    LEFT JOIN (SELECT store_key, order_date AS sales_day, quantity FROM stage_sales)
        USING (store_key, sales_day)
    GROUP BY ALL"""


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.cluster_customers(dataset(spark, data_dir, "stage_sales"))


CUSTOMER_VALUE_CLUSTERS_SQL = """
    SELECT customer_key, (max(max(order_date)) OVER () - max(order_date))::int AS recency_days,
        count(*) AS line_count,
        coalesce(sum(quantity * unit_price::decimal(20,2)), 0)::decimal(20,2) AS revenue
    FROM stage_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key"""
