"""Table specs, key constraints and metric definitions for the star schema."""

from __future__ import annotations

from lakewright.operators.keys import ForeignKey
from lakewright.tables.loads import ColumnSpec, TableSpec
from lakewright.tables.metric_views import MetricDefinition


def _key(name: str, comment: str, data_type: str = "bigint") -> ColumnSpec:
    return ColumnSpec(name, data_type, comment, required=True)


TABLES = {
    "dim_date": TableSpec(
        "One row per calendar day",
        [
            _key("date_key", "The day as yyyyMMdd", "int"),
            _key("calendar_date", "The day", "date"),
            ColumnSpec("year", "int", "Four-digit year"),
            ColumnSpec("quarter", "int", "1 to 4"),
            ColumnSpec("month", "int", "1 to 12"),
            ColumnSpec("month_name", "string", "In English"),
            ColumnSpec("day_of_week", "string", "In English"),
            ColumnSpec("is_weekend", "boolean", "Saturday or Sunday"),
        ],
        ["date_key"],
    ),
    "dim_product": TableSpec(
        "One row per product",
        [
            _key("product_key", "Identifies the product"),
            _key("sku", "Article number derived from the key", "string"),
            ColumnSpec("product_name", "string", "Brand, category and SKU"),
            ColumnSpec("category", "string", "Range that the product belongs to"),
            ColumnSpec("brand", "string", "Name it is sold under"),
            ColumnSpec("unit_cost", "decimal(10,2)", "What one unit costs to buy in"),
        ],
        ["product_key"],
    ),
    "dim_customer": TableSpec(
        "One row per customer",
        [
            _key("customer_key", "Identifies the customer"),
            ColumnSpec("customer_name", "string", "Label derived from the key"),
            ColumnSpec("segment", "string", "Kind of buyer"),
            ColumnSpec("region", "string", "Where the customer lives"),
            ColumnSpec("signup_date", "date", "When the account was opened"),
        ],
        ["customer_key"],
    ),
    "dim_store": TableSpec(
        "One row per store",
        [
            _key("store_key", "Identifies the store"),
            ColumnSpec("store_name", "string", "Label derived from the key"),
            ColumnSpec("region", "string", "Where the store trades"),
            ColumnSpec("channel", "string", "How the store sells"),
        ],
        ["store_key"],
    ),
    "fact_sales": TableSpec(
        "One row per order line",
        [
            _key("order_id", "Identifies the line"),
            _key("date_key", "Day of the order", "int"),
            _key("product_key", "What was sold"),
            _key("customer_key", "Who bought it"),
            _key("store_key", "Where it was sold"),
            ColumnSpec("quantity", "int", "Units on the line"),
            ColumnSpec("unit_price", "decimal(10,2)", "Charged per unit"),
            ColumnSpec("revenue", "decimal(20,2)", "Quantity times unit price"),
        ],
        ["order_id"],
    ),
    "fact_returns": TableSpec(
        "One row per returned order line",
        [
            _key("return_id", "Identifies the return"),
            _key("order_id", "The line that came back"),
            _key("date_key", "Day of the return", "int"),
            _key("product_key", "What came back"),
            _key("customer_key", "Who sent it back"),
            ColumnSpec("quantity", "int", "Units that came back"),
            ColumnSpec("return_amount", "decimal(12,2)", "Refund paid"),
            ColumnSpec("return_reason", "string", "As given by the customer"),
        ],
        ["return_id"],
    ),
    "fact_inventory": TableSpec(
        "One row per monthly stock count of a product in a store",
        [
            _key("snapshot_date_key", "Day of the count", "int"),
            _key("product_key", "What was counted"),
            _key("store_key", "Where it was counted"),
            ColumnSpec("stock_on_hand", "int", "Units counted"),
            ColumnSpec(
                "stock_received", "int", "Units delivered since the count before"
            ),
        ],
        ["snapshot_date_key", "product_key", "store_key"],
    ),
}

FOREIGN_KEYS = (
    ForeignKey("fk_sales_date", "fact_sales", "date_key", "dim_date", "date_key"),
    ForeignKey(
        "fk_sales_product", "fact_sales", "product_key", "dim_product", "product_key"
    ),
    ForeignKey(
        "fk_sales_customer",
        "fact_sales",
        "customer_key",
        "dim_customer",
        "customer_key",
    ),
    ForeignKey("fk_sales_store", "fact_sales", "store_key", "dim_store", "store_key"),
    ForeignKey(
        "fk_returns_order", "fact_returns", "order_id", "fact_sales", "order_id"
    ),
    ForeignKey("fk_returns_date", "fact_returns", "date_key", "dim_date", "date_key"),
    ForeignKey(
        "fk_returns_product",
        "fact_returns",
        "product_key",
        "dim_product",
        "product_key",
    ),
    ForeignKey(
        "fk_returns_customer",
        "fact_returns",
        "customer_key",
        "dim_customer",
        "customer_key",
    ),
    ForeignKey(
        "fk_inventory_date",
        "fact_inventory",
        "snapshot_date_key",
        "dim_date",
        "date_key",
    ),
    ForeignKey(
        "fk_inventory_product",
        "fact_inventory",
        "product_key",
        "dim_product",
        "product_key",
    ),
    ForeignKey(
        "fk_inventory_store", "fact_inventory", "store_key", "dim_store", "store_key"
    ),
)

# Staging tables that feed the star schema, mapped to their expected unique keys.
STAGE_KEYS = {
    "stage_products": ["product_key"],
    "stage_customers": ["customer_key"],
    "stage_stores": ["store_key"],
    "stage_sales": ["order_id"],
    "stage_returns": ["return_id"],
    "stage_inventory": ["snapshot_date", "product_key", "store_key"],
}

SALES_METRICS = MetricDefinition(
    facts="stage_sales",
    lookups={
        "product": ("stage_products", "product_key"),
        "customer": ("stage_customers", "customer_key"),
        "store": ("stage_stores", "store_key"),
    },
    dimensions={
        "order_month": "trunc(order_date, 'month')",
        "category": "product.category",
        "brand": "product.brand",
        "segment": "customer.segment",
        "region": "store.region",
        "channel": "store.channel",
    },
    measures={
        "line_count": "count(*)",
        "units": "sum(quantity)",
        "revenue": "CAST(sum(quantity * unit_price) AS decimal(20,2))",
        "gross_margin": "CAST(sum(quantity * (unit_price - product.unit_cost)) AS decimal(20,2))",
        "customer_count": "count(DISTINCT customer_key)",
        "revenue_per_unit": "try_divide(CAST(sum(quantity * unit_price) AS double), sum(quantity))",
    },
)
