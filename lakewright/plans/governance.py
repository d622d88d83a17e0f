"""Publish customer views with redaction, column masking and row-level security."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from lakewright.functions.masking import keep_last
from lakewright.operators.policies import (
    Memberships,
    Policy,
    RowRule,
    mask_for_group,
    mask_except_for_group,
)
from lakewright.operators.rows import union_by_name
from lakewright.sqltext import literal_rows
from lakewright.tables import governed
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table

CUSTOMER_TABLE = "silver.sales_customers"
VIEWS = ("customers", "customers_m", "customers_geo")

# User groups and their country row filters. The first matching rule applies.
ENGINEERS = "dataeng"
ANALYSTS = "da"
STAFF = "account users"
COUNTRY_RULES = (
    RowRule(ENGINEERS, "country = 'Australia'"),
    RowRule(ANALYSTS, "country = 'Japan'"),
    RowRule(STAFF, "country = 'USA'"),
)
ADDRESS_RULE = mask_for_group(ANALYSTS, "address")


def build_masking_policy(lake: Lakehouse) -> Policy:
    """Build a policy that masks emails for non-engineers and redacts addresses for analysts.

    Registers the email mask as the SQL function ``silver.keep_last_two``.
    """
    mask = governed.publish_mask(lake, "silver.keep_last_two", keep_last)
    return Policy(
        columns=[mask_except_for_group(ENGINEERS, "email_address", mask), ADDRESS_RULE]
    )


def publish_customers(
    lake: Lakehouse, contacts_df: DataFrame, memberships: Memberships
) -> None:
    """Write the unmasked contacts to silver and publish the three gold views over them."""
    Table(lake, CUSTOMER_TABLE).replace(contacts_df)
    governed.publish_memberships(lake, memberships)
    policies = (
        Policy(
            columns=[mask_except_for_group(ENGINEERS, "email_address"), ADDRESS_RULE]
        ),
        build_masking_policy(lake),
        Policy(rows=COUNTRY_RULES),
    )
    for view, policy in zip(VIEWS, policies):
        governed.publish_governed_view(lake, f"gold.{view}", CUSTOMER_TABLE, policy)


def build_exposure_report(lake: Lakehouse, users: Iterable[str]) -> DataFrame:
    """Count the visible rows and the masked emails and addresses for each view and user."""
    users = list(users)
    view_user_pairs = [(view, user) for user in users for view in VIEWS]
    visible_dfs = [
        governed.read_as_users(lake, f"gold.{view}", users).withColumn(
            "view_name", lit(view)
        )
        for view in VIEWS
    ]
    # Include every pair so that users with no visible rows still appear in the report.
    all_pairs_df = literal_rows(
        lake.spark, view_user_pairs, "view_name string, reader string"
    )
    return (
        union_by_name([*visible_dfs, all_pairs_df])
        .groupBy("view_name", "reader")
        .agg(
            count("customer_id").alias("visible_rows"),
            expr(
                "count_if(NOT (email_address <=> stored.email_address)) AS altered_emails"
            ),
            expr("count_if(NOT (address <=> stored.address)) AS altered_addresses"),
        )
    )
