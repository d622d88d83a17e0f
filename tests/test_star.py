import math
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from lakewright.operators.metrics import Lookup, MetricView
from lakewright.plans import star_schema
from lakewright.queries import star as queries
from lakewright.queries.datasets import TRADING_PERIOD, dataset, load_staged_extracts
from lakewright.reports.inventory import roll_forward
from lakewright.star import dimensions, facts
from lakewright.star.model import TABLES
from tests.expected import assert_rows

STOCK_COUNT_SCHEMA = "snapshot_date date, product_key long, store_key long, stock_on_hand int, stock_received int"


@pytest.fixture
def metrics(frame):
    return MetricView(
        frame([(1, 7), (2, 7), (9, 8), (None, None)], "shop_key int, buyer int"),
        dimensions={"town": "shop.town"},
        measures={"buyers": "count(DISTINCT buyer)", "lines": "count(*)"},
        lookups={
            "shop": Lookup(
                frame([(1, "A"), (2, "B")], "shop_key int, town string"), "shop_key"
            )
        },
    )


def assert_matches_distribution(values, probabilities):
    counts, total = Counter(values), len(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        stddev = math.sqrt(total * probability * (1 - probability))
        assert abs(counts[value] - total * probability) <= 5 * stddev + 1


def test_metric_selections(metrics):
    assert_rows(metrics.select([], ["buyers", "lines"]), [(2, 4)])
    assert_rows(metrics.select(["town"], ["buyers"]), [("A", 1), ("B", 1), (None, 1)])
    assert_rows(metrics.select(["town"], []), [("A",), ("B",), (None,)])
    assert_rows(
        metrics.select([], []), [(1, 7, "A"), (2, 7, "B"), (9, 8, None), (None,) * 3]
    )


@pytest.mark.parametrize(
    "selection", [(["city"], []), ([], ["town"]), (None, []), ([], None)]
)
def test_metric_selection_rejects_unknown_names_and_none(metrics, selection):
    with pytest.raises(ValueError):
        metrics.select(*selection)


def test_load_records_schema_metadata_and_is_idempotent(spark, lake, rough_data):
    tables = star_schema.build_tables_from_extracts(
        load_staged_extracts(spark, rough_data), *TRADING_PERIOD
    )
    first_report = star_schema.load(lake, "prod", "star", tables).collect()
    assert_rows(star_schema.load(lake, "prod", "star", tables), first_report)

    entries = [lake.describe(f"prod.star.{name}") for name in TABLES]
    assert all(
        entry["comment"] and entry["table_properties"]["primary_key"]
        for entry in entries
    )
    assert all(column["comment"] for entry in entries for column in entry["columns"])
    property_names = [name for entry in entries for name in entry["table_properties"]]
    assert sum(name.startswith("foreign_key.") for name in property_names) == 11


def test_rolling_date_dimension_is_empty_when_all_dates_are_null(frame):
    assert dimensions.build_rolling_date_dimension(
        frame([(None,)], "day date"), "day"
    ).isEmpty()


def test_product_names_do_not_truncate_long_keys(frame):
    rows = [(7, None, " Pots"), (12345678901, "B", "C")]
    products_df = frame(rows, "product_key bigint, brand string, category string")
    names_df = dimensions.label_products(products_df).select("product_name")
    assert_rows(names_df, [(" Pots SKU-0007",), ("B C SKU-12345678901",)])


def test_inventory_snapshot_is_dense_across_multiple_store_blocks(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(facts, "STORES_PER_BLOCK", 2)
    count_rows = [(date(2024, 1, 1), 0, 0, -2, None), (date(2024, 1, 2), 0, 1, 5, 5)]
    counts_df = frame(count_rows, STOCK_COUNT_SCHEMA)
    products_df = spark.range(30).toDF("product_key")
    stores_df = spark.range(7).toDF("store_key")
    assert_rows(
        facts.build_inventory_snapshot(
            products_df, stores_df, counts_df, date(2024, 1, 31), months=2
        ),
        [
            (*key, *((-2, 0, True) if key == (20240101, 0, 0) else (0, 0, False)))
            for key in product([20231201, 20240101], range(30), range(7))
        ],
    )


def test_book_stock_rolls_forward_from_zero_floor(frame):
    monthly_stock = [(1, -2, 50), (2, 4, 5), (4, 0, 0), (5, 9, 6)]
    counts_df = frame(
        [
            (date(2024, month, 1), 1, 1, *quantities)
            for month, *quantities in monthly_stock
        ],
        STOCK_COUNT_SCHEMA,
    )
    sales = [(date(2023, 12, 31), 9), (date(2024, 1, 1), 1), (date(2024, 2, 1), 7)]
    sales_df = frame(
        [(1, 1, *sale) for sale in sales],
        "product_key bigint, store_key bigint, order_date date, quantity int",
    )
    month = F.month("snapshot_date")
    result_df = roll_forward(counts_df, sales_df).select(
        month, "sold_units", "book_stock"
    )
    assert_rows(result_df, [(1, 0, -2), (2, 1, 2), (4, 7, 0), (5, 0, 6)])


def test_seeded_customers_match_expected_distributions(spark, small_data):
    rows = queries.seeded_customer_attributes(spark, small_data).collect()
    assert len(rows) == dataset(spark, small_data, "stage_customers").count()
    segments = {"Consumer": 0.6, "Small Business": 0.3, "Enterprise": 0.1}
    regions = ("North America", "Europe", "APAC", "LATAM")
    assert_matches_distribution([row.segment for row in rows], segments)
    assert_matches_distribution(
        [row.signup_date.year for row in rows], {2024: 366 / 731, 2025: 365 / 731}
    )
    assert_matches_distribution(
        [(row.segment, row.region) for row in rows],
        {
            (s, r): probability / 4
            for s, probability in segments.items()
            for r in regions
        },
    )


def test_seeded_prices_are_within_markup_range(spark, rough_data):
    rows = queries.seeded_sales_prices(spark, rough_data).collect()
    products_df = dataset(spark, rough_data, "stage_products")
    costs = dict(products_df.select("product_key", "unit_cost").collect())
    cent = Decimal("0.01")
    assert len(rows) == dataset(spark, rough_data, "stage_sales").count()
    assert_matches_distribution(
        [row.quantity for row in set(rows)], dict.fromkeys(range(1, 6), 0.2)
    )
    for row in rows:
        cost = costs.get(row.product_key)
        if cost is None:
            assert row.unit_price is None
        else:
            assert (cost * Decimal("1.3")).quantize(cent) <= row.unit_price <= cost * 2
            assert row.revenue == row.quantity * row.unit_price


@pytest.mark.parametrize("data", ["small_data", "rough_data"])
def test_returns_are_sampled_from_distinct_sales_lines_without_nulls(
    request, spark, data
):
    folder = request.getfixturevalue(data)
    staged_sales = dataset(spark, folder, "stage_sales").collect()
    lines = {line for line in staged_sales if None not in tuple(line)}
    returns = queries.returns_exact_sample(spark, folder).collect()
    assert sorted(row.return_id for row in returns) == list(
        range(1, len(lines) * 8 // 100 + 1)
    )
    candidate_returns = Counter(
        (
            line.order_id,
            int(f"{line.order_date:%Y%m%d}"),
            line.product_key,
            line.customer_key,
        )
        + (units, units * line.unit_price)
        for line in lines
        for units in {min(line.quantity, sampled_units) for sampled_units in (1, 2, 3)}
    )
    assert Counter(row[1:7] for row in returns) <= candidate_returns
    reasons = ["Defective", "Wrong Item", "No Longer Needed"]
    reasons += ["Better Price Found", "Damaged in Transit"]
    assert_matches_distribution(
        [row.return_reason for row in returns], dict.fromkeys(reasons, 0.2)
    )


def test_seeded_star_schema_row_counts_match_staged_extracts(spark, tiny_data):
    report = {
        row.table_name: row
        for row in queries.seeded_star_schema(spark, tiny_data).collect()
    }
    row_counts = {
        name: df.count() for name, df in load_staged_extracts(spark, tiny_data).items()
    }
    sales = report["fact_sales"]
    inventory = report["fact_inventory"]
    assert sales.rows_loaded + sales.rows_rejected == row_counts["stage_sales"]
    assert inventory[1:5] == (
        6 * row_counts["stage_products"] * row_counts["stage_stores"],
        0,
        0,
        0,
    )
    assert report["fact_returns"].rows_loaded == pytest.approx(
        0.08 * sales.rows_loaded, rel=0.1
    )
    assert report["dim_customer"].rows_loaded == row_counts["stage_customers"]
