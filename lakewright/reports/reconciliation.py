"""Audits that reconcile row counts and amounts across files, layers and systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    stack,
    when,
    zeroifnull,
)

from lakewright.functions.dates import month_start
from lakewright.functions.money import MONEY_TYPE, cents, from_cents, money_or_zero
from lakewright.functions.parsing import parse_date
from lakewright.operators.cdc import IS_DELETE, get_latest_changes
from lakewright.operators.lookups import join_dimension
from lakewright.operators.rows import union_by_name
from lakewright.retail import PRODUCT_CHANGES, SALE_COLUMNS
from lakewright.scratch import materialize
from lakewright.sqltext import literal_rows
from lakewright.star.facts import revenue

OUTCOMES = ("no_order_id", "duplicate", "unknown_product", "deleted_product", "in_gold")


def audit_file_ingestion(order_lines: DataFrame) -> DataFrame:
    """Count the new, resent, repeated and late rows in each ingested file.

    A line is new in the first file that contains it and resent in later files. Duplicates within a
    file count as repeated. A row is late if its order date is before the start of the month
    preceding the file's landing date.
    """
    files = materialize(
        order_lines.groupBy("file_name")
        .agg(F.min("landed_at").alias("landed_at"))
        .orderBy("landed_at", "file_name")
        .withColumn("file_no", monotonically_increasing_id())
    )
    file_lines = join_dimension(
        order_lines.select(*SALE_COLUMNS, "file_name"), files, ["file_name"]
    )
    distinct_lines = file_lines.select(*SALE_COLUMNS, "file_no").distinct()
    new_lines = distinct_lines.groupBy(*SALE_COLUMNS).agg(
        F.min("file_no").alias("file_no")
    )

    daily_counts = file_lines.groupBy("file_no", "landed_at", "order_date").agg(
        count("*").alias("rows")
    )
    late_cutoff = add_months(month_start(col("landed_at").cast("date")), -1)
    late_count = when(parse_date("order_date") < late_cutoff, col("rows"))
    partial_counts = [
        daily_counts.select("file_no", "rows", late_count.alias("late")),
        distinct_lines.select("file_no", lit(1).alias("line")),
        new_lines.select("file_no", lit(1).alias("new_line")),
    ]
    file_metrics = (
        union_by_name(partial_counts)
        .groupBy("file_no")
        .agg(
            F.sum("rows").alias("row_count"),
            count("new_line").alias("new_rows"),
            (count("line") - count("new_line")).alias("resent_rows"),
            (F.sum("rows") - count("line")).alias("repeated_rows"),
            zeroifnull(F.sum("late")).alias("late_rows"),
        )
    )
    return files.join(file_metrics, "file_no").drop("file_no")


def reconcile_layers(order_lines: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Total bronze rows and amounts by outcome: included in gold, or the reason for exclusion."""
    product_totals = (
        order_lines.groupBy(*SALE_COLUMNS)
        .agg((count("*") - 1).alias("copies"))
        .groupBy("product_id", isnull("order_id").alias("lacks_id"))
        .agg(
            count("*").alias("lines"),
            F.sum(cents("total_amount")).alias("line_cents"),
            F.sum("copies").alias("copies"),
            F.sum(col("copies") * cents("total_amount")).alias("copy_cents"),
        )
    )
    missing_id_case = when(col("lacks_id"), "no_order_id")
    line_outcome = (
        missing_id_case.when(isnull(IS_DELETE), "unknown_product")
        .when(col(IS_DELETE), "deleted_product")
        .otherwise("in_gold")
    )
    stacked_outcomes = stack(
        lit(2),
        *(line_outcome, "lines", "line_cents"),
        *(missing_id_case.otherwise("duplicate"), "copies", "copy_cents"),
    )
    products = get_latest_changes(product_changes, PRODUCT_CHANGES)
    observed_outcomes = product_totals.join(products, "product_id", "left").select(
        stacked_outcomes.alias("outcome", "rows", "cents")
    )
    all_outcomes = literal_rows(
        observed_outcomes.sparkSession, zip(OUTCOMES), "outcome string"
    )
    return (
        union_by_name([observed_outcomes, all_outcomes])
        .groupBy("outcome")
        .agg(
            zeroifnull(F.sum("rows")).alias("row_count"),
            money_or_zero(from_cents(F.sum("cents"))).alias("amount_total"),
        )
    )


def reconcile_payments(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the billed and paid amounts for each transaction. Null amounts count as 0.

    Both inputs go through a single aggregation, which also deduplicates payment messages.
    """
    net_cents = zeroifnull(cents("total_amount")) - zeroifnull(cents("discount_amount"))
    inputs = [
        sales.filter(isnotnull("transaction_id")).select(
            "transaction_id", net_cents.alias("net")
        ),
        payments.select("transaction_id", zeroifnull("amount").alias("amount")),
    ]
    billed, paid = col("billed"), col("paid")
    status = (
        when(billed.isNull(), "no_order")
        .when(paid.isNull(), "no_payment")
        .when(paid == billed, "matched")
        .when(paid < billed, "underpaid")
        .otherwise("overpaid")
    )
    return (
        union_by_name(inputs)
        .groupBy("transaction_id")
        .agg(
            count("net").alias("line_count"),
            from_cents(F.sum("net")).alias("billed"),
            F.max("amount").cast(MONEY_TYPE).alias("paid"),
        )
        .withColumn("status", status)
    )


def returns_against_sales(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Validate returns against sales by order id, and report the first failed check for each."""

    def aggregate_by_order(
        df: DataFrame, date_column: str, amount: Column, *aliases: str
    ) -> DataFrame:
        return (
            df.filter(isnotnull("order_id"))
            .distinct()
            .groupBy("order_id")
            .agg(F.min(date_column), F.sum("quantity"), F.sum(amount).cast(MONEY_TYPE))
            .toDF("order_id", date_column, *aliases)
        )

    refund = col("return_amount")
    return_totals = aggregate_by_order(
        returns, "return_date", refund, "returned_units", "refunded"
    )
    sales_totals = aggregate_by_order(
        sales, "order_date", revenue(), "sold_units", "revenue"
    )
    status = (
        when(isnull("is_sold"), "no_sale")
        .when(col("return_date") < col("order_date"), "before_sale")
        .when(col("returned_units") > col("sold_units"), "too_many_units")
        .when(col("refunded") > col("revenue"), "over_refunded")
        .otherwise("ok")
    )
    return return_totals.join(
        sales_totals.withColumn("is_sold", lit(True)), "order_id", "left"
    ).select(
        "order_id",
        "returned_units",
        "refunded",
        "sold_units",
        "revenue",
        status.alias("status"),
    )
