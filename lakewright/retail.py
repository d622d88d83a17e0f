"""Retail feed schemas, CDC definitions and data quality rules shared by all jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakewright.operators.cdc import ChangeFeed
from lakewright.operators.quality import Expectations
from lakewright.sqltext import to_ddl

SALE_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "transaction_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "discount_amount": "double",
    "total_amount": "double",
    "order_date": "string",
}
SALE_COLUMNS = tuple(SALE_TYPES)
SALE_SCHEMA = to_ddl(SALE_TYPES)
SALE_EXPECTATIONS = Expectations({"valid_order_id": "order_id IS NOT NULL"})

PRODUCT_CHANGE_SCHEMA = (
    "record_id bigint, product_id bigint, product_name string, product_category string,"
    " product_price double, operation string, seq_num bigint"
)
PRODUCT_CHANGES = ChangeFeed(
    keys=("product_id",),
    sequence="seq_num",
    values=("product_name", "product_category", "product_price"),
    delete_when="operation = 'DELETE'",
    arrival="record_id",
)

CUSTOMER_CHANGE_SCHEMA = (
    "record_id bigint, customer_id bigint, customer_name string, customer_email string,"
    " customer_city string, customer_state string, changed_at timestamp_ntz, operation string,"
    " sequence_num bigint"
)
CUSTOMER_DETAILS = (
    "customer_name",
    "customer_email",
    "customer_city",
    "customer_state",
)
CUSTOMER_CHANGES = ChangeFeed(
    keys=("customer_id",),
    sequence="sequence_num",
    values=(*CUSTOMER_DETAILS, "changed_at"),
    delete_when="operation = 'DELETE'",
    arrival="record_id",
)


def clean_sales(order_lines: DataFrame) -> DataFrame:
    """Drop order lines with a null order id and deduplicate the rest across source files."""
    return SALE_EXPECTATIONS.split(order_lines).kept.select(*SALE_COLUMNS).distinct()


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``transaction_id`` and ``columns``, assuming duplicates are identical."""
    return payments.select("transaction_id", *columns).distinct()
