"""Batch sales pipeline: CSV files -> bronze -> silver -> two gold views.

Each task overwrites its output atomically and reads only the persisted output of the upstream task,
so the pipeline can be rerun from any task.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakewright.functions.money import MONEY_TYPE, cents_sql
from lakewright.operators.ranking import top_n_per_group
from lakewright.operators.rows import union_by_name
from lakewright.operators.schema import conform_to_schema, type_sql
from lakewright.retail import SALE_TYPES
from lakewright.sources.files import read_files
from lakewright.sources.records import AUDIT_COLUMNS, audit_columns
from lakewright.sources.replay import FILE_COLUMNS
from lakewright.sqltext import to_ddl
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table
from lakewright.tables.views import publish_view

BRONZE_SALES = "bronze.sales"
SILVER_SALES = "silver.sales_cleaned"
PLACES = 5
# Gold view name -> (column to rank, decimal places to round the sales total to).
GOLD_REPORTS = {
    "top_5_customers": ("customer_id", 2),
    "top_5_products": ("product_id", 0),
}


def load_bronze(
    lake: Lakehouse,
    catalog: str,
    table: str,
    source: str | Sequence[str],
    **options: object,
) -> DataFrame:
    """Overwrite ``<catalog>.bronze.<table>`` from any CSV source, inferring the schema.

    Adds audit columns for the load time and the source file's name, modification time and path.
    """
    bronze = Table(lake.use(catalog), f"bronze.{table}")
    bronze.replace(
        read_files(lake.spark, source, "csv", **options).rows(*audit_columns())
    )
    return bronze.read()


def clean_silver(lake: Lakehouse, catalog: str) -> DataFrame:
    """Overwrite silver sales from bronze, dropping rows with nulls and deduplicating per file.

    Keeps every bronze column except the audit columns, and casts the sales columns to their standard
    types. Duplicates across files are retained. The streaming pipeline is stricter on duplicates and
    more lenient on nulls. Emits a warning if every bronze row contains a null.
    """
    lake = lake.use(catalog)
    bronze_df = lake.read(BRONZE_SALES)
    silver = Table(lake, SILVER_SALES)
    column_types = {
        field.name: SALE_TYPES.get(field.name.lower(), type_sql(field.dataType))
        for field in bronze_df.drop(*AUDIT_COLUMNS, *FILE_COLUMNS).schema
    }
    sales_df = conform_to_schema(
        bronze_df,
        to_ddl({**(column_types or SALE_TYPES), "file_name": "string"}),
        exact=True,
    )
    silver.replace(sales_df.dropna().distinct().drop("file_name"))
    if silver.read().isEmpty() and not bronze_df.isEmpty():
        warnings.warn(
            f"every row of {BRONZE_SALES} has a null, so {SILVER_SALES} is empty"
        )
    return silver.read()


def publish_gold(lake: Lakehouse, catalog: str) -> DataFrame:
    """Publish the top customers and products by sales as views over silver, and return both reports."""
    lake = lake.use(catalog)
    exact_total = f"CAST(sum({cents_sql('total_amount')}) AS decimal(20,0)) / 100"
    reports = []
    for report_name, (entity_col, scale) in GOLD_REPORTS.items():
        query = f"""
            SELECT {entity_col}, CAST(round({exact_total}, {scale}) AS {MONEY_TYPE}) AS total_sales
            FROM {lake.resolve(SILVER_SALES)}
            GROUP BY {entity_col}
            ORDER BY total_sales DESC, {entity_col}
            LIMIT {PLACES}"""
        publish_view(lake, f"gold.{report_name}", query)
        report_df = lake.read(f"gold.{report_name}").withColumnRenamed(
            entity_col, "entity_id"
        )
        reports.append(report_df.withColumn("report", lit(report_name)))
    ranked_df = top_n_per_group(
        union_by_name(reports), ["report"], "total_sales", "entity_id", PLACES
    )
    return ranked_df.select("report", "place", "entity_id", "total_sales")


def run(lake: Lakehouse, catalog: str, source: str, **options: object) -> DataFrame:
    """Run all three tasks and return the gold reports. A failure skips the downstream tasks."""
    load_bronze(lake, catalog, "sales", source, **options)
    clean_silver(lake, catalog)
    return publish_gold(lake, catalog)
