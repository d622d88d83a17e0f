"""Create and load the star schema tables, and report load and data quality metrics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from lakewright.functions.dates import date_key
from lakewright.functions.money import MONEY_TYPE
from lakewright.operators.lookups import join_dimension
from lakewright.operators.rows import union_by_name
from lakewright.scratch import materialize
from lakewright.session import run_concurrently
from lakewright.star import dimensions, seeded
from lakewright.star.facts import build_sales_facts, build_snapshot_grid
from lakewright.star.model import FOREIGN_KEYS, TABLES
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.loads import load_typed
from lakewright.tables.table import Table

AMOUNT_COLUMNS = {"fact_sales": "revenue", "fact_returns": "return_amount"}


def build_tables_from_extracts(
    extracts: Mapping[str, DataFrame], start_date: date, end_date: date
) -> dict[str, DataFrame]:
    """Build the seven tables, with a date dimension from ``start_date`` through ``end_date``."""
    returns = extracts["stage_returns"]
    inventory = extracts["stage_inventory"]
    return {
        "dim_date": dimensions.build_date_dimension(
            returns.sparkSession, start_date, end_date
        ),
        "dim_product": dimensions.label_products(extracts["stage_products"]),
        "dim_customer": dimensions.label_customers(extracts["stage_customers"]),
        "dim_store": dimensions.label_stores(extracts["stage_stores"]),
        "fact_sales": build_sales_facts(extracts["stage_sales"]),
        "fact_returns": returns.withColumn("date_key", date_key(col("return_date"))),
        "fact_inventory": inventory.withColumn(
            "snapshot_date_key", date_key(col("snapshot_date"))
        ),
    }


def build_tables_from_seed(
    extracts: Mapping[str, DataFrame],
    start_date: date,
    end_date: date,
    seed: int = seeded.DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Like :func:`build_tables_from_extracts`, but synthetic except for keys and order dates."""
    products = seeded.generate_products(extracts["stage_products"], seed)
    customers = seeded.generate_customers(
        extracts["stage_customers"], start_date, end_date, seed
    )
    stores = seeded.generate_stores(extracts["stage_stores"], seed)
    sales = seeded.generate_sales(extracts["stage_sales"], products, seed)
    snapshot_grid = build_snapshot_grid(products, stores, end_date)
    return {
        "dim_date": dimensions.build_date_dimension(
            sales.sparkSession, start_date, end_date
        ),
        "dim_product": dimensions.label_products(products),
        "dim_customer": dimensions.label_customers(customers),
        "dim_store": dimensions.label_stores(stores),
        "fact_sales": sales,
        "fact_returns": seeded.generate_returns(sales, seed),
        "fact_inventory": seeded.generate_inventory(snapshot_grid, seed),
    }


def load(
    lake: Lakehouse, catalog: str, schema: str, rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Create the seven tables in ``catalog.schema``, overwrite their data and return the report.

    Rows with a null in a required column go to ``<table>_quarantine``. Key constraints are stored
    as table properties and not enforced: duplicates and orphans are loaded and counted in the
    report. Each table is overwritten atomically, so the job is safe to rerun if interrupted.
    """
    lake = lake.use(catalog, schema)

    def load_table(name: str) -> None:
        table = Table(lake, name)
        load_typed(table, TABLES[name], rows[name])
        fk_properties = {
            f"foreign_key.{fk.name}": f"{fk.column} -> {fk.parent}.{fk.parent_column}"
            for fk in FOREIGN_KEYS
            if fk.child == name
        }
        if fk_properties:
            table.set_properties(fk_properties)

    run_concurrently(lake.spark, load_table, TABLES)
    return report(lake)


def report(lake: Lakehouse) -> DataFrame:
    """Report loaded and rejected rows, duplicate keys, orphans and total amount per table."""
    parent_key_columns = {fk.parent: fk.parent_column for fk in FOREIGN_KEYS}

    def read_distinct_keys(parent: str) -> DataFrame:
        return materialize(
            lake.read(parent).select(parent_key_columns[parent]).distinct()
        )

    keys_by_parent = dict(
        zip(
            parent_key_columns,
            run_concurrently(lake.spark, read_distinct_keys, parent_key_columns),
        )
    )
    metric_dfs = [
        metric_df.withColumn("table_name", lit(name))
        for name in TABLES
        for metric_df in _compute_table_metrics(lake, name, keys_by_parent)
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("table_name")
        .agg(
            F.sum("loaded").alias("rows_loaded"),
            F.sum("rejected").alias("rows_rejected"),
            F.sum("repeated").alias("repeated_keys"),
            zeroifnull(F.sum("loaded") - F.sum("with_all_parents")).alias(
                "orphan_rows"
            ),
            F.sum("amount").cast(MONEY_TYPE).alias("amount_total"),
        )
    )


def _compute_table_metrics(
    lake: Lakehouse, name: str, keys_by_parent: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield single-row metric DataFrames for a table, given each parent table's distinct keys."""
    df = lake.read(name)
    amount = expr(AMOUNT_COLUMNS.get(name, "NULL")).cast(MONEY_TYPE)
    yield (
        df.groupBy(*TABLES[name].primary_key)
        .agg(count("*").alias("rows"), F.sum(amount).alias("amount"))
        .agg(
            zeroifnull(F.sum("rows")).alias("loaded"),
            count_if(col("rows") > 1).alias("repeated"),
            F.sum("amount").alias("amount"),
        )
    )
    yield lake.read(f"{name}_quarantine").agg(count("*").alias("rejected"))

    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child == name]
    matched_df = df
    for fk in foreign_keys:
        parent_keys = keys_by_parent[fk.parent].toDF(fk.column)
        matched_df = join_dimension(
            matched_df, parent_keys, [fk.column], "left_semi", keyed_like=df
        )
    if foreign_keys:
        yield matched_df.agg(count("*").alias("with_all_parents"))
