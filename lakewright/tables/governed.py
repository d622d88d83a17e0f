"""Views that apply row filters and column masks based on the user's group memberships."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakewright.operators.policies import Mask, Memberships, Policy, membership_sql
from lakewright.sqltext import text_literal
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.views import publish_function, publish_view

GROUPS_FUNCTION = "governance.groups_of"
_CURRENT_USER_SQL = "current_user()"
_STORED_ALIAS_SQL = "AS stored"


def publish_mask(lake: Lakehouse, name: str, mask: Mask) -> Mask:
    """Register a mask as a SQL function, and return a mask that calls that function."""
    function_name = publish_function(
        lake, name, "clear_text STRING", "STRING", mask("clear_text")
    )
    return lambda value: f"{function_name}({value})"


def publish_memberships(lake: Lakehouse, memberships: Memberships) -> None:
    """Publish group memberships, which take effect immediately in the catalog's governed views.

    Memberships are a SQL function rather than a table, so a governed view needs no join.
    """
    groups_sql = membership_sql(memberships, "reader")
    publish_function(
        lake, GROUPS_FUNCTION, "reader STRING", "ARRAY<STRING>", groups_sql
    )


def publish_governed_view(
    lake: Lakehouse, name: str, table: str, policy: Policy
) -> None:
    """Publish a view of ``table`` that enforces ``policy`` for the querying user.

    :func:`publish_memberships` must have been called for the catalog.
    """
    groups_sql = f"{lake.resolve(GROUPS_FUNCTION)}({_CURRENT_USER_SQL})"
    select_list = ", ".join(policy.select_sql(lake.read(table).columns, groups_sql))
    query = f"SELECT {select_list} FROM {lake.resolve(table)} {_STORED_ALIAS_SQL} WHERE {policy.where_sql(groups_sql)}"
    publish_view(lake, name, query, comment=f"{table} as the current user may see it")


def read_as_user(lake: Lakehouse, view: str, user: str) -> DataFrame:
    """Run a published view's definition with ``user`` substituted for the current user."""
    definition = lake.describe(view)["view_text"]
    return lake.spark.sql(
        definition.replace(_CURRENT_USER_SQL, ":reader"), {"reader": user}
    )


def read_as_users(lake: Lakehouse, view: str, users: Sequence[str]) -> DataFrame:
    """Evaluate a view for each user in one scan, adding ``reader`` and the raw ``stored`` row."""
    definition = lake.describe(view)["view_text"].replace(_CURRENT_USER_SQL, "_reader")
    user_literals = ", ".join(map(text_literal, users))
    lateral_view_sql = (
        f"{_STORED_ALIAS_SQL} LATERAL VIEW explode(array({user_literals})) AS _reader"
    )
    query_body = definition.removeprefix("SELECT").replace(
        _STORED_ALIAS_SQL, lateral_view_sql, 1
    )
    return lake.spark.sql(
        f"SELECT _reader AS reader, struct(stored.*) AS stored, {query_body}"
    )
