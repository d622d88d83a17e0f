"""Streaming pipeline: three landing directories -> three bronze and three silver tables -> gold.

    sales     -> bronze.sales     -> silver.sales      (deduplicated, with an order id) -+
    products  -> bronze.products  -> silver.products   (current state, SCD Type 1)      -+-> gold
    customers -> bronze.customers -> silver.customers  (full history, SCD Type 2)

Each run processes the files that arrived since the previous run, then stops.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_date

from lakewright import retail
from lakewright.reports.sales import product_insights_sql
from lakewright.session import run_concurrently
from lakewright.sqltext import as_schema
from lakewright.streaming.cdc import CurrentStateTable, HistoryTable
from lakewright.streaming.expectations import ValidatedTable
from lakewright.streaming.ingest import FileLoader
from lakewright.tables.kinds import open_table
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.streamed import StreamedTable
from lakewright.tables.views import StoredView

# Columns required by the silver tables. Source files may reorder them or include extra columns.
FEED_SCHEMAS = {
    "sales": retail.SALE_SCHEMA,
    "products": retail.PRODUCT_CHANGE_SCHEMA,
    "customers": retail.CUSTOMER_CHANGE_SCHEMA,
}
LOAD_COLUMNS = "rescued_data string, file_name string, file_path string, load_date date"


@dataclass(frozen=True)
class Landing:
    """The landing directory and reader options for a feed's CSV files."""

    folder: str
    options: Mapping[str, str] = field(default_factory=dict)


def land_bronze(lake: Lakehouse, feed: str, landing_zone: Landing) -> DataFrame:
    """Ingest a feed's new files into ``bronze.<feed>``, adding the file name and load date.

    The schema evolves to include new source columns, with inferred types. Values that cannot be
    cast to their column's type are preserved in ``rescued_data``.
    """
    table_name = f"bronze.{feed}"
    load_date = current_date().alias("load_date")
    StreamedTable(lake, table_name).create(
        as_schema(f"{FEED_SCHEMAS[feed]}, {LOAD_COLUMNS}")
    )
    loader = FileLoader(
        lake,
        table_name,
        landing_zone.folder,
        "csv",
        infer_types=True,
        extra=[load_date],
        **landing_zone.options,
    )
    loader.catch_up()
    return loader.read()


def refine_sales(lake: Lakehouse) -> DataFrame:
    """Append unseen bronze sales to ``silver.sales``, dropping and counting those without an id."""
    silver = ValidatedTable(lake, "silver.sales", retail.SALE_EXPECTATIONS)
    with open_table(lake, "bronze.sales").new_rows(silver.name) as sales_df:
        silver.catch_up(sales_df.select(*retail.SALE_COLUMNS), distinct=True)
    return silver.read()


def refine_products(lake: Lakehouse) -> DataFrame:
    """Apply new bronze product changes to the SCD Type 1 table ``silver.products``."""
    silver = CurrentStateTable(lake, "silver.products", retail.PRODUCT_CHANGES)
    with open_table(lake, "bronze.products").new_rows(silver.name) as changes_df:
        silver.catch_up(changes_df)
    return silver.read()


def refine_customers(lake: Lakehouse) -> DataFrame:
    """Apply new bronze customer changes to the history table ``silver.customers``."""
    silver = HistoryTable(lake, "silver.customers", retail.CUSTOMER_CHANGES)
    with open_table(lake, "bronze.customers").new_rows(silver.name) as changes_df:
        silver.catch_up(changes_df)
    return silver.read()


SILVER_TRANSFORMS = {
    "sales": refine_sales,
    "products": refine_products,
    "customers": refine_customers,
}


def build_insights_view(lake: Lakehouse) -> StoredView:
    """Define the gold materialized view over the silver sales and products tables."""
    return StoredView(
        lake,
        "gold.product_insights",
        product_insights_sql(
            lake.resolve("silver.sales"), lake.resolve("silver.products")
        ),
        comment="Orders, units and revenue for each current product category and name",
    )


def run(
    lake: Lakehouse, sales: Landing, products: Landing, customers: Landing
) -> DataFrame:
    """Update all seven tables and return the gold report.

    The three feeds run concurrently. Gold is refreshed only if all of them succeed.
    """
    landing_zones = {"sales": sales, "products": products, "customers": customers}

    def process_feed(feed: str) -> None:
        land_bronze(lake, feed, landing_zones[feed])
        SILVER_TRANSFORMS[feed](lake)

    run_concurrently(lake.spark, process_feed, landing_zones)
    return build_insights_view(lake).refresh()
