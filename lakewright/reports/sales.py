"""Sales reports.

Sales are always pre-aggregated to one row per join key before being joined to a dimension. This
shrinks the join by orders of magnitude and avoids skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lakewright.functions.dates import month_start
from lakewright.functions.money import (
    MONEY_TYPE,
    cents,
    cents_sql,
    from_cents,
    from_cents_sql,
    money_or_zero,
    money_sum,
    round_to_whole_units,
)
from lakewright.functions.parsing import parse_date
from lakewright.operators.cdc import IS_DELETE, deduplicate_by_precedence
from lakewright.operators.policies import Memberships, Policy
from lakewright.operators.ranking import top_n_per_group
from lakewright.operators.rows import union_by_name
from lakewright.retail import CUSTOMER_CHANGES
from lakewright.star.facts import revenue


def product_insights_sql(sales_table: str, products_table: str) -> str:
    """Build SQL that aggregates orders, units, revenue and discounts by product category and name.

    Sales with no matching product are dropped, and products with the same category and name are
    grouped together. ``total_orders`` counts order lines, and ``avg_order_value`` is per line.
    Order dates are compared as strings.
    """
    revenue_cents = cents_sql("total_amount")
    total_revenue = from_cents_sql("sum(revenue)")
    return f"""
        WITH per_product AS (
            SELECT product_id, count(order_id) AS lines, sum(quantity) AS units,
                sum({revenue_cents}) AS revenue, count({revenue_cents}) AS priced_lines,
                sum({cents_sql("discount_amount")}) AS discounts,
                min(order_date) AS first_date, max(order_date) AS last_date
            FROM {sales_table} GROUP BY product_id)
        SELECT product_category, product_name, sum(lines) AS total_orders,
            sum(units) AS total_quantity_sold, {total_revenue} AS total_revenue,
            CAST(round(try_divide({total_revenue}, sum(priced_lines)), 2) AS {MONEY_TYPE}) AS avg_order_value,
            {from_cents_sql("sum(discounts)")} AS total_discounts,
            {from_cents_sql("sum(revenue) - sum(discounts)")} AS net_revenue,
            min(first_date) AS first_order_date, max(last_date) AS last_order_date
        FROM per_product JOIN {products_table} USING (product_id)
        GROUP BY product_category, product_name"""


def product_insights(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Run the :func:`product_insights_sql` query on the sales and products DataFrames."""
    query = product_insights_sql("{sales}", "{products}")
    return sales.sparkSession.sql(query, sales=sales, products=products)


def aggregate_sales_by_key(sales: DataFrame, key: str) -> DataFrame:
    """Compute exact ``total_sales`` per ``key``, excluding sales with a null amount."""
    priced_sales = sales.filter(isnotnull("total_amount"))
    return priced_sales.groupBy(key).agg(money_sum("total_amount").alias("total_sales"))


def top_products_per_category(
    sales: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products per category by sales rounded to whole currency units.

    Ties are broken by the lower product id.
    """
    totals = aggregate_sales_by_key(sales, "product_id")
    rounded_totals = totals.withColumn(
        "total_sales", round_to_whole_units(col("total_sales"))
    )
    ranked = top_n_per_group(
        rounded_totals.join(products, "product_id"),
        ["product_category"],
        "total_sales",
        "product_id",
        n,
    )
    return ranked.select(
        "product_category", "place", "product_id", "product_name", "total_sales"
    )


def top_customers_per_reader(
    sales: DataFrame,
    contacts: DataFrame,
    policy: Policy,
    memberships: Memberships,
    n: int = 5,
) -> DataFrame:
    """Return each reader's top ``n`` customers by sales, among those visible under ``policy``.

    The policy is applied before ranking, so a hidden customer cannot be inferred from a rank gap.
    """
    customer_totals = aggregate_sales_by_key(sales, "customer_id").join(
        contacts, "customer_id"
    )
    visible_customers = policy.apply_for_each(customer_totals, memberships)
    ranked = top_n_per_group(
        visible_customers, ["reader"], "total_sales", "customer_id", n
    )
    return ranked.select(
        "reader", "place", "customer_id", "email_address", "total_sales"
    )


def sales_by_state_at_order(sales: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the customer's state of residence as of the end of the order date.

    The as-of join is implemented with a union and a window. Sales and changes are aggregated to one
    row per customer and day, and a running maximum forward-fills each customer's latest change.
    Window size is bounded by the number of days, however many sales or changes a customer has.
    """
    feed = CUSTOMER_CHANGES
    daily_changes = (
        deduplicate_by_precedence(
            feed.split(customer_changes).kept,
            [*feed.keys, feed.sequence],
            feed.precedence,
        )
        .filter(isnotnull("changed_at"))
        .groupBy("customer_id", col("changed_at").cast("date").alias("day"))
        .agg(F.max(struct(feed.sequence, IS_DELETE, "customer_state")).alias("change"))
    )
    daily_sales = (
        sales.withColumn("day", parse_date("order_date"))
        .groupBy("customer_id", "day")
        .agg(count("day").alias("lines"), F.sum(cents("total_amount")).alias("cents"))
    )
    latest_change = F.max("change").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    is_matched = col("change")[IS_DELETE].eqNullSafe(False)
    return (
        union_by_name([daily_sales, daily_changes])
        .withColumn("change", latest_change)
        .filter(col("lines") > 0)
        .groupBy(
            month_start(col("day")).alias("order_month"),
            is_matched.alias("matched"),
            when(is_matched, col("change.customer_state")).alias("customer_state"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            money_or_zero(from_cents(F.sum("cents"))).alias("total_sales"),
        )
    )


def return_rates(
    sales: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute net revenue and return rate per month and category.

    Sales are attributed to the order month and returns to the return month.
    """
    sales_facts = sales.select(
        month_start(col("order_date")).alias("month_start"),
        "product_key",
        col("quantity").alias("sold_units"),
        revenue().alias("revenue"),
    )
    return_facts = returns.select(
        month_start(col("return_date")).alias("month_start"),
        "product_key",
        col("quantity").alias("returned_units"),
        col("return_amount").alias("refunds"),
    )
    aggregations = [
        zeroifnull(F.sum("sold_units")).alias("sold_units"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        zeroifnull(F.sum("returned_units")).alias("returned_units"),
        money_or_zero(F.sum("refunds")).alias("refunds"),
    ]
    return (
        union_by_name([sales_facts, return_facts])
        .groupBy("month_start", "product_key")
        .agg(*aggregations)
        .join(products, "product_key", "left")
        .groupBy("month_start", "category")
        .agg(*aggregations)
        .withColumn("net_revenue", (col("revenue") - col("refunds")).cast(MONEY_TYPE))
        .withColumn("return_rate", try_divide("returned_units", "sold_units"))
    )
