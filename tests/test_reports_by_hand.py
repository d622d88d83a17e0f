"""Test audits and reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakewright.queries.index import all_queries
from tests.expected import assert_rows

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
PRODUCT_CHANGES = [
    "record_id product_id seq_num operation product_category product_name",
    (1, 1, 2, "UPDATE", "Pots", "Pan"),
    (2, 1, 1, "INSERT", "Old", "Late"),
    (3, 2, 1, "INSERT", "Pots", "Lid"),
    (4, 2, 1, "DELETE", None, None),
    (5, 3, 1, "delete", "Pots", "Wok"),
    (6, 4, None, "INSERT", "Pots", "Unplaced"),
]


@pytest.fixture
def report(spark, tiny_data, tmp_path):
    """Return a query runner for datasets given as a header and rows. Omitted columns are null."""

    def run_query(query_name: str, **datasets: list):
        for name, (columns, *rows) in datasets.items():
            schema = pq.read_schema(f"{tiny_data}/{name}.parquet")
            schema = pa.schema(field.with_nullable(True) for field in schema)
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_ingestion_audit_counts_new_resent_duplicate_and_late_rows(report):
    first_arrival = datetime(2024, 2, 1)
    second_arrival = datetime(2024, 3, 5)
    feed = [
        "file_name landed_at order_id order_date",
        *[("z.csv", first_arrival, 1, "2024-01-31")] * 2,
        *[("a.csv", second_arrival, 1, "2024-01-31")] * 3,
        ("a.csv", second_arrival, 2, "2024-02-01"),
        ("a.csv", second_arrival, None, "2023/01/01"),
    ]
    expected = [
        ("z.csv", first_arrival, 2, 1, 0, 1, 0),
        ("a.csv", second_arrival, 5, 2, 1, 2, 3),
    ]
    assert_rows(report("file_ingestion_audit", order_feed=feed), expected)


def test_layer_reconciliation_assigns_one_outcome_per_row(report):
    order_lines = [
        *[(None, 1, 1.0)] * 2,
        *[(1, 1, 2.0)] * 3,
        (2, 2, 8.0),
        (3, 3, None),
        (4, 4, 16.0),
    ]
    feed = ["order_id product_id total_amount", *order_lines]
    assert_rows(
        report("layer_reconciliation", order_feed=feed, product_feed=PRODUCT_CHANGES),
        [
            ("no_order_id", 2, 2),
            ("duplicate", 2, 4),
            ("unknown_product", 1, 16),
            ("deleted_product", 1, 8),
            ("in_gold", 2, 2),
        ],
    )


def test_change_feed_audit_classifies_changes_against_prior_records(report):
    products = [
        "record_id delivery product_id seq_num product_name",
        (1, 1, 7, 5, "in order"),
        (2, 1, None, 1, "unusable"),
        (3, 2, 7, 5, "in order"),
        (4, 2, 7, 5, "conflicting"),
        (5, 2, 7, 3, "late"),
        (6, 2, 7, 4, "late"),
    ]
    customers = ["record_id delivery customer_id sequence_num", (7, 1, 7, 1)]
    assert_rows(
        report("change_feed_audit", product_feed=products, customer_feed=customers),
        [
            ("product_feed", 1, 1, 0, 0, 0, 1),
            ("product_feed", 2, 0, 1, 1, 2, 0),
            ("customer_feed", 1, 0, 0, 0, 0, 1),
        ],
    )


def test_payments_are_reconciled_against_discounted_order_lines(report):
    feed = [
        "order_id transaction_id total_amount discount_amount",
        *[(1, 1, 10.0, 2.0)] * 2,
        *[(1, 1, 1.0, None), (2, 2, 5.0, 0.0), (3, 3, None, None), (4, 4, 7.0, 0.0)],
        (None, 5, 3.0, 0.0),
    ]
    payments = ["transaction_id amount", (1, 9), (1, 9), (2, None), (3, 1), (5, 3)]
    assert_rows(
        report("payment_reconciliation", order_feed=feed, payments=payments),
        [
            (1, 2, 9, 9, "matched"),
            (2, 1, 5, 0, "underpaid"),
            (3, 1, 0, 1, "overpaid"),
            (4, 1, 7, None, "no_payment"),
            (5, 0, None, 3, "no_order"),
        ],
    )


def test_returns_audit_reports_first_failed_check(report):
    sales = [
        "order_id order_date quantity unit_price",
        *[(n, FEB, 2, 5) for n in (1, 1, 2, 3, 4)],
    ]
    returns = [
        "order_id return_date quantity return_amount",
        *[(1, FEB, 2, 10), (2, JAN, 9, 99), (3, FEB, 2, 99), (3, None, 1, None)],
        *[(4, FEB, None, 11), (5, FEB, 1, 1), (None, FEB, 1, 1)],
    ]
    assert_rows(
        report("returns_against_sales", stage_sales=sales, stage_returns=returns),
        [
            (1, 2, 10, 2, 10, "ok"),
            (2, 9, 99, 2, 10, "before_sale"),
            (3, 3, 99, 2, 10, "too_many_units"),
            (4, None, 11, 2, 10, "over_refunded"),
            (5, 1, 1, None, None, "no_sale"),
        ],
    )


def test_sales_join_customer_version_as_of_end_of_order_date(report):
    changes = [
        "record_id customer_id sequence_num changed_at operation customer_state",
        (1, 1, 1, datetime(2024, 1, 2, 23, 59), "INSERT", "North"),
        (2, 1, 2, datetime(2024, 1, 4), "UPDATE", "South"),
        (3, 1, 3, datetime(2024, 2, 1, 12), "DELETE", "South"),
    ]
    order_dates = [
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
        "2024-01-04",
        "2024-02-01",
        "2024-02-30",
    ]
    order_lines = [
        (n, 1, order_date, 2.0**n) for n, order_date in enumerate(order_dates)
    ]
    feed = ["order_id customer_id order_date total_amount", *order_lines]
    assert_rows(
        report("sales_at_customer_version", order_feed=feed, customer_feed=changes),
        [
            (JAN, False, None, 1, 1),
            (JAN, True, "North", 2, 6),
            (JAN, True, "South", 1, 8),
            (FEB, False, None, 1, 16),
        ],
    )


def test_returns_are_aggregated_by_return_month(report):
    rates_df = report(
        "return_rate_metrics",
        stage_sales=[
            "order_date product_key quantity unit_price",
            *[(JAN, 1, 2, 5)] * 2,
        ],
        stage_returns=[
            "return_date product_key quantity return_amount",
            (JAN, 1, 1, 4),
            (FEB, 9, 3, 6),
        ],
        stage_products=["product_key category", (1, "Pots")],
    )
    assert_rows(
        rates_df,
        [(JAN, "Pots", 4, 20, 1, 4, 16, 0.25), (FEB, None, 0, 0, 3, 6, -6, None)],
    )


def test_sell_through_counts_only_sales_with_matching_inventory_snapshot(report):
    snapshots = [
        (JAN, 1, 1, 8),
        (JAN, 1, 1, 10),
        (JAN, 2, 1, -2),
        (JAN, 9, 1, None),
        (None, 1, 1, 5),
    ]
    sales = [*[(date(2024, 1, 31), 1, 1, 2)] * 2, (FEB, 1, 1, 7), (JAN, 1, 2, 7)]
    assert_rows(
        report(
            "inventory_sell_through",
            stage_inventory=[
                "snapshot_date product_key store_key stock_on_hand",
                *snapshots,
            ],
            stage_sales=["order_date product_key store_key quantity", *sales],
            stage_products=["product_key category", (1, "Pots"), (2, "Pots")],
        ),
        [(JAN, 1, "Pots", 2, 1, 8, 4, 0.5), (JAN, 1, None, 1, 1, 0, 0, None)],
    )


def test_row_policies_apply_before_customer_ranking(report):
    contacts = [(1, "a@x.io", "Australia"), (2, "b@y.io", "Japan"), (3, None, "usa")]
    assert_rows(
        report(
            "governed_sales_report",
            order_feed=[
                "order_id customer_id total_amount",
                (1, 1, 5.0),
                (2, 2, 5.0),
                (3, 3, 9.0),
            ],
            contacts=["customer_id email_address country", *contacts],
        ),
        [
            *[(user, 1, 1, "a@x.io", 5) for user in ("eng", "dual")],
            ("analyst", 1, 2, "****io", 5),
            *[
                ("guest", 1, 3, None, 9),
                ("guest", 2, 1, "****io", 5),
                ("guest", 3, 2, "****io", 5),
            ],
        ],
    )


def test_products_are_ranked_by_rounded_totals(report):
    order_lines = [*[(1, 1, 2.5)] * 2, (2, 3, 3.49), (3, 2, 99.0), (None, 3, 99.0)]
    feed = ["order_id product_id total_amount", *order_lines]
    ranking_df = report(
        "top_products_per_category", order_feed=feed, product_feed=PRODUCT_CHANGES
    )
    assert_rows(ranking_df, [("Pots", 1, 1, "Pan", 3), ("Pots", 2, 3, "Wok", 3)])


def test_fact_lookup_preserves_unmatched_keys_and_rounds_price_band_half_even(report):
    # 1.3 times the cost of 0.05 is 0.065, which half-even rounding takes to 0.06.
    unit_cost, low_price, high_price = map(Decimal, ("0.05", "0.06", "0.11"))
    order_lines = [
        (1, JAN, 1, 1, 1, 2, low_price),
        (2, FEB, 1, 9, None, 1, high_price),
        (3, None, 9, 1, 1, None, low_price),
    ]
    columns = (
        "order_id order_date product_key customer_key store_key quantity unit_price"
    )
    assert_rows(
        report(
            "fact_sales_lookup",
            stage_sales=[columns, *order_lines],
            stage_products=["product_key category unit_cost", (1, "Pots", unit_cost)],
            stage_customers=["customer_key segment", (1, "Trade")],
            stage_stores=["store_key channel", (1, "Web")],
        ),
        [
            (
                1,
                20240101,
                1,
                1,
                1,
                2,
                low_price,
                2 * low_price,
                "Pots",
                "Trade",
                "Web",
                unit_cost,
                True,
            ),
            (
                2,
                20240201,
                1,
                9,
                None,
                1,
                high_price,
                high_price,
                "Pots",
                None,
                None,
                unit_cost,
                False,
            ),
            (3, None, 9, 1, 1, None, low_price, None, None, "Trade", "Web", None, None),
        ],
    )
