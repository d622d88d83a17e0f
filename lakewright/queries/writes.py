"""Queries that append to, merge into, delete from and export tables."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lakewright import scratch
from lakewright.functions.cells import sanitize_cell
from lakewright.operators.rows import split_rows
from lakewright.queries.datasets import (
    FIRST_RUN_LAST_DELIVERY,
    dataset,
    stage_feed_files,
    split_into_runs,
)
from lakewright.queries.shared_sql import ALL_SALES, SALE_COLUMNS_SQL
from lakewright.retail import SALE_COLUMNS, SALE_SCHEMA
from lakewright.sinks.exports import Export, ExportError
from lakewright.sources.files import read_files
from lakewright.tables.changes import MERGE_ACTION, delete_where, merge_into
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table
from lakewright.tables.versioned import VersionedTable

FREE_TEXT_COLUMNS = (
    "first_name",
    "last_name",
    "email_address",
    "phone_number",
    "address",
)


def _reverse_columns(df: DataFrame) -> DataFrame:
    return df.select(*reversed(df.columns))


def _escape_formula_sql(expression: str) -> str:
    return rf"regexp_replace({expression}, '^([=+@\t\r-])', '''\1')"


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches to a new table, the second with its column order reversed."""
    first_batch, second_batch = split_rows(
        dataset(spark, data_dir, "stage_sales"), "order_date < '2025-01-01'"
    )
    table = Table(Lakehouse.sandbox(spark), "silver.sales")
    table.append(first_batch)
    table.append(_reverse_columns(second_batch))
    return table.read()


APPEND_BY_NAME_SQL = "SELECT * FROM stage_sales"


def sales_append_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a full folder before and after new files land, then count the copies of each sale."""
    files = stage_feed_files(spark, data_dir, "order_feed")
    table = VersionedTable(Lakehouse.sandbox(spark), "bronze.sales")
    for last_delivery in (FIRST_RUN_LAST_DELIVERY, None):
        folder = files.deliver(last_delivery).folder()
        records = read_files(spark, folder, "csv", infer_types=False, **files.options)
        table.append(records.typed(SALE_SCHEMA).rows())
    return table.read().groupBy(*SALE_COLUMNS).agg(count("*").alias("stored_copies"))


SALES_APPEND_DISTINCT_SQL = f"""
    SELECT {SALE_COLUMNS_SQL}, sum(if(delivery <= {FIRST_RUN_LAST_DELIVERY}, 2, 1))::bigint AS stored_copies
    FROM order_feed GROUP BY ALL"""


def sales_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines from later deliveries into the earlier ones, keyed on order and product."""
    first_batch, second_batch = split_into_runs(dataset(spark, data_dir, "order_feed"))
    table = VersionedTable(Lakehouse.sandbox(spark), "silver.sales")
    table.append(first_batch.select(*SALE_COLUMNS))
    source = second_batch.select(*SALE_COLUMNS).distinct()
    merge_into(table, source, ["order_id", "product_id"], record_action=True)
    return table.read().fillna({MERGE_ACTION: "kept"})


SALES_MERGE_UPSERT_SQL = f"""
    WITH target AS ({ALL_SALES} WHERE delivery <= {FIRST_RUN_LAST_DELIVERY}),
    source AS (SELECT DISTINCT * FROM ({ALL_SALES} WHERE delivery > {FIRST_RUN_LAST_DELIVERY})),
    sole AS (SELECT * FROM source QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1)
    SELECT target.*, 'kept' AS merge_action FROM target ANTI JOIN sole USING (order_id, product_id)
    UNION ALL
    SELECT sole.*, 'updated' FROM sole JOIN target USING (order_id, product_id)
    UNION ALL
    SELECT source.*, 'inserted' FROM source ANTI JOIN target USING (order_id, product_id)"""


def delete_rows_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete sales with a non-positive quantity or a discount greater than their total."""
    table = VersionedTable(Lakehouse.sandbox(spark), "silver.sales")
    table.append(dataset(spark, data_dir, "order_feed").select(*SALE_COLUMNS))
    delete_where(table, "quantity <= 0 OR discount_amount > total_amount")
    return table.read()


DELETE_ROWS_WHERE_SQL = f"""
    {ALL_SALES} WHERE (quantity <= 0 OR discount_amount > total_amount) IS NOT TRUE"""


def external_table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a managed and an external table, then read the external table's files by path."""
    lake = Lakehouse.sandbox(spark)
    payments = dataset(spark, data_dir, "payments")
    external_path = f"{scratch.create_scratch_dir(spark)}/payments"
    for name, location in (
        ("external_payments", external_path),
        ("managed_payments", None),
    ):
        table = Table(lake, name)
        table.create(payments.schema, location=location)
        table.append(payments)
        table.drop()
    return spark.read.parquet(external_path)


EXTERNAL_TABLE_DROP_SQL = "SELECT * FROM payments"


def export_csv_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contacts twice as CSV escaped against formula injection, and read it back."""
    export = Export(spark, scratch.create_scratch_dir(spark), "contacts", "csv")
    contacts = dataset(spark, data_dir, "contacts")
    for _ in range(2):
        export.write(contacts)
    return export.read()


EXPORT_CSV_SAFE_SQL = f"""
    SELECT customer_id, nullif({_escape_formula_sql("COLUMNS(* EXCLUDE (customer_id))")}, '') AS "\\0"
    FROM contacts"""


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the returns twice as JSON Lines with dates and decimals as strings, and read it back."""
    export = Export(spark, scratch.create_scratch_dir(spark), "returns", "json")
    returns = dataset(spark, data_dir, "stage_returns")
    for _ in range(2):
        export.write(returns)
    return export.read()


EXPORT_JSON_RECORDS_SQL = """
    SELECT * REPLACE (return_date::varchar AS return_date, return_amount::varchar AS return_amount)
    FROM stage_returns"""


def export_append_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a CSV export: reordered columns are accepted, and a missing column is rejected."""
    stock_counts = dataset(spark, data_dir, "stage_inventory")
    first_batch, second_batch = split_rows(stock_counts, "snapshot_date < '2025-10-01'")
    export = Export(spark, scratch.create_scratch_dir(spark), "inventory", "csv")
    export.write(first_batch)
    export.append(_reverse_columns(second_batch))
    with suppress(ExportError):
        export.append(stock_counts.drop("stock_received"))
    return export.read()


EXPORT_APPEND_CHECKED_SQL = "SELECT * FROM stage_inventory"


def spreadsheet_safe_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize the contacts' free-text columns for spreadsheets, and count changed cells per row."""
    sanitized = {name: sanitize_cell(col(name)) for name in FREE_TEXT_COLUMNS}
    change_flags = [
        (~cell.eqNullSafe(col(name))).cast("int") for name, cell in sanitized.items()
    ]
    return dataset(spark, data_dir, "contacts").select(
        "customer_id",
        *[cell.alias(name) for name, cell in sanitized.items()],
        sum(change_flags).alias("changed_cells"),
    )


_SANITIZED_EXPRESSIONS = {
    name: _escape_formula_sql(
        rf"regexp_replace(c.{name}, '[^\t\n\r\x20-\x{{10FFFF}}]', '', 'g')"
    )
    for name in FREE_TEXT_COLUMNS
}
_CHANGED_CELL_COUNT_SQL = " + ".join(
    f"({sql} IS DISTINCT FROM c.{name})::int"
    for name, sql in _SANITIZED_EXPRESSIONS.items()
)
SPREADSHEET_SAFE_CELLS_SQL = f"""
    SELECT customer_id, {", ".join(f"{sql} AS {name}" for name, sql in _SANITIZED_EXPRESSIONS.items())},
        {_CHANGED_CELL_COUNT_SQL} AS changed_cells
    FROM contacts c"""
