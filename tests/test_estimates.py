"""Compare approximate aggregates with exact results computed by brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lakewright.operators import sketches
from lakewright.queries import estimates
from lakewright.queries.datasets import dataset


@pytest.fixture(params=["small_data", "rough_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, data):
    customers = defaultdict(set)
    sales_df = dataset(spark, data, "stage_sales").select(
        "store_key", "order_date", "customer_key"
    )
    for store, day, customer in sales_df.dropna().collect():
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            customers[store, period].add(customer)
    results = estimates.approx_distinct_customers(spark, data).collect()
    assert sorted(row[:2] for row in results) == sorted(customers)
    for store, period, estimate in results:
        assert estimate == pytest.approx(len(customers[store, period]), rel=0.05, abs=2)


def test_hll_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    df = spark.range(600_000).selectExpr(
        "id DIV 200000 AS part", "pmod(id, 250000) AS value"
    )
    sketches_df = sketches.build_hll_sketches(df, ["part"], "value")
    assert all(len(row.summary) < 33_000 for row in sketches_df.collect())
    (total,) = sketches.estimate_distinct_counts(sketches_df, [], "estimate").collect()
    assert total.estimate == pytest.approx(250_000, rel=0.03)


def test_amount_percentiles(spark, data):
    amounts = defaultdict(list)
    for payment in set(
        dataset(spark, data, "payments").filter("amount IS NOT NULL").collect()
    ):
        amounts[payment.store_key].append(payment.amount)
    results = estimates.approx_amount_quantiles(spark, data).collect()
    assert len(results) == 3 * len(amounts)
    for store, percentile, count, estimate in results:
        ordered = sorted(amounts[store])
        min_rank = bisect_left(ordered, estimate) + 1
        max_rank = bisect_right(ordered, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys(spark, data):
    feed = dataset(spark, data, "order_feed").collect()
    results = estimates.approx_hot_keys(spark, data).collect()
    for column in ("product_id", "customer_id"):
        counts = Counter(row[column] for row in feed if row[column] is not None)
        total = counts.total()
        hot_keys = {row.key_value: row for row in results if row.column_name == column}
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            hot_keys
        )
        for key, row in hot_keys.items():
            assert counts[key] >= 0.005 * total and row.total_rows == total
            assert abs(row.row_estimate - counts[key]) <= 0.005 * total


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    expr = "CASE WHEN pmod(id, 100) = 0 THEN -1 WHEN pmod(id, 250) = 1 THEN -2 ELSE id END AS key"
    df = spark.range(10**6).selectExpr(expr)
    (result,) = sketches.find_frequent_values(df, ["key"], 0.01).collect()
    assert result.key_value == -1 and result.row_estimate == pytest.approx(
        10_000, abs=5_000
    )
