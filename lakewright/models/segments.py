"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from operator import attrgetter

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from lakewright.functions.money import money_or_zero
from lakewright.scratch import materialize
from lakewright.session import run_concurrently
from lakewright.star.facts import revenue

RFM_COLUMNS = ("recency_days", "line_count", "revenue")
# A single initialization can waste a cluster on one outlier, so keep the best of several runs.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 40
# In standard deviations. Smaller centroid shifts reassign very few customers.
TOLERANCE = 0.01


def compute_customer_rfm(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (days, as of the latest sale), line count and revenue."""
    per_customer = materialize(
        sales.dropna(subset=["customer_key", "order_date"])
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("line_count"),
            money_or_zero(F.sum(revenue())).alias("revenue"),
        )
    )
    as_of_date = per_customer.agg(F.max("last_order")).collect()[0][0]
    recency = datediff(lit(as_of_date).cast("date"), "last_order")
    return per_customer.withColumn("recency_days", recency).select(
        "customer_key", *RFM_COLUMNS
    )


def cluster_customers(sales: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return RFM metrics with a k-means ``cluster_no``, numbered by ascending mean revenue.

    The metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = compute_customer_rfm(sales)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    moments = customers.agg(
        *[array(avg(x), stddev_pop(x)) for x in log_features]
    ).collect()[0]
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("cluster_no", lit(1))
    scaled = [
        (x - mean) / stddev
        for x, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(features_df)

    models = run_concurrently(sales.sparkSession, fit, SEEDS)
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    mean_revenues = (
        predictions.groupBy("prediction").agg(avg("revenue").alias("mean")).collect()
    )
    by_revenue = sorted(mean_revenues, key=attrgetter("mean", "prediction"))
    cluster_no = array_position(
        lit([row.prediction for row in by_revenue]), col("prediction")
    )
    return predictions.select(
        "customer_key", *RFM_COLUMNS, cluster_no.cast("int").alias("cluster_no")
    )
