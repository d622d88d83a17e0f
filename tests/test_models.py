"""Evaluate the models on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakewright.models import classifier, demand, segments
from lakewright.queries import predictions
from lakewright.queries.datasets import load_datasets
from lakewright.queries.flows import CENSUS_ROWS_SQL
from tests.expected import assert_rows, connect

LINE_SCHEMA = (
    "customer_key bigint, order_date date, quantity int, unit_price decimal(10,2)"
)


def area_under_roc(labeled_scores):
    """Return ROC AUC, the probability that a positive example scores above a negative one."""
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label == target])
        for target in (True, False)
    )
    return np.mean((np.sign(positives[:, None] - negatives) + 1) / 2)


def fetch_rows(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_income_model(spark, small_data):
    probabilities = dict(predictions.census_income_model(spark, small_data).collect())
    holdout_rows = fetch_rows(
        small_data,
        f"""SELECT respondent_id, max(income) FROM ({CENSUS_ROWS_SQL})
        WHERE delivery > 4 AND respondent_id IS NOT NULL GROUP BY ALL""",
    )
    assert set(probabilities) == set(dict(holdout_rows)) and all(
        0 <= p <= 1 for p in probabilities.values()
    )
    assert (
        area_under_roc(
            [
                (income == "high", probabilities[key])
                for key, income in holdout_rows
                if income
            ]
        )
        >= 0.72
    )


def test_return_risk_model(spark, small_data):
    labeled_scores = (
        predictions.return_risk_model(spark, small_data).drop("order_id").collect()
    )
    ((return_rate,),) = fetch_rows(
        small_data,
        """SELECT avg(coalesce(order_id IN (SELECT order_id FROM stage_returns), false)::int)
        FROM stage_sales WHERE order_id IS NOT NULL AND order_date < '2025-07-01'""",
    )
    assert area_under_roc(labeled_scores) >= 0.67
    assert np.mean([score for _, score in labeled_scores]) == pytest.approx(
        return_rate, abs=0.02
    )


def test_classifier_scores_nulls_and_unseen_categories(frame, tmp_path):
    schema = "size int, kind string"
    model_path = str(tmp_path / "model")
    train_df = frame([(n, "a") for n in range(-20, 21)], schema)
    classifier.Classifier(["size"], ["kind"]).train(
        train_df, col("size") > 0, model_path
    )
    test_df = frame([(15, "new"), (None, None), (-15, "a")], schema)
    scored_df = classifier.score(test_df, model_path, "chance")
    positive_score, null_score, negative_score = (
        row.chance for row in scored_df.collect()
    )
    assert 1 >= positive_score > 0.9 > null_score > 0.1 > negative_score >= 0


def test_classifier_predicts_even_odds_without_training_rows(frame, tmp_path):
    model_path = str(tmp_path / "model")
    classifier.Classifier(["size"], []).train(
        frame([], "size int"), col("size") > 0, model_path
    )
    (row,) = classifier.score(frame([(1,)], "size int"), model_path, "chance").collect()
    assert row.chance == pytest.approx(0.5)


def test_forecast_outperforms_store_mean_baseline(spark, small_data):
    rows = predictions.daily_demand_forecast(spark, small_data).collect()
    store_means = dict(
        fetch_rows(
            small_data,
            """SELECT store_key, sum(quantity) / 700 FROM stage_sales
            WHERE order_date BETWEEN '2024-01-01' AND '2025-11-30' GROUP BY ALL""",
        )
    )
    squared_error = sum((row.actual_units - row.forecast_units) ** 2 for row in rows)
    assert squared_error <= 0.9 * sum(
        (row.actual_units - store_means[row.store_key]) ** 2 for row in rows
    )


def test_forecast_does_not_leak_future_sales(spark, rough_data):
    sales_df, stores_df = load_datasets(
        spark, rough_data, "stage_sales", "stage_stores"
    )

    def forecast(history_df):
        forecast_df = demand.forecast_units(
            history_df, stores_df, date(2024, 1, 1), date(2025, 6, 30), 7
        )
        return [row.forecast_units for row in sorted(forecast_df.collect())]

    assert forecast(sales_df) == pytest.approx(
        forecast(sales_df.filter("order_date <= '2025-06-30'"))
    )
    assert set(forecast(sales_df.limit(0))) == {0.0}


def test_value_clusters_are_compact_and_numbered_by_revenue(spark, small_data):
    rows = predictions.customer_value_clusters(spark, small_data).collect()
    labels = np.array([row.cluster_no for row in rows])
    features = np.array([row[1:4] for row in rows], dtype=float)
    log_features = np.log1p(features.clip(0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == n].mean(axis=0) for n in (1, 2, 3, 4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    revenues = [features[labels == n, 2].mean() for n in (1, 2, 3, 4)]

    assert set(labels) == {1, 2, 3, 4} and revenues == sorted(revenues)
    assert np.mean(distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_value_clusters_handle_identical_customers_and_empty_input(frame):
    sales_df = frame(
        [(key, date(2024, 1, 1), None, None) for key in (1, 2, None)], LINE_SCHEMA
    )
    assert_rows(
        segments.cluster_customers(sales_df), [(1, 0, 1, 0, 1), (2, 0, 1, 0, 1)]
    )
    assert segments.cluster_customers(sales_df.limit(0)).isEmpty()
    with_revenue_df = sales_df.union(frame([(3, date(2024, 1, 1), 2, 5)], LINE_SCHEMA))
    assert_rows(
        segments.cluster_customers(with_revenue_df).select("cluster_no"),
        [(1,), (1,), (2,)],
    )
