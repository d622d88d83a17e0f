"""Views, materialized views and SQL UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from lakewright.sqltext import quote_columns, properties_sql
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import CLUSTERING_PROPERTY, Table


def publish_view(lake: Lakehouse, name: str, query: str, **properties: str) -> None:
    """Create or atomically redefine a view, then set ``properties`` such as ``comment``.

    A view is evaluated on every read, so it reflects the current data in its source tables.
    """
    identifier = lake.prepare(name)
    lake.spark.sql(
        f"{'ALTER' if lake.exists(name) else 'CREATE'} VIEW {identifier} AS {query}"
    )
    if properties:
        lake.spark.sql(f"ALTER VIEW {identifier} SET {properties_sql(properties)}")


def publish_function(
    lake: Lakehouse, name: str, parameters: str, returns: str, body: str
) -> str:
    """Create or replace a scalar SQL function and return its identifier.

    Spark inlines the body into each query, so a call costs no more than the expression itself.
    """
    identifier = lake.prepare(name)
    lake.spark.sql(
        f"CREATE OR REPLACE FUNCTION {identifier}({parameters}) RETURNS {returns} RETURN {body}"
    )
    return identifier


@dataclass(frozen=True)
class StoredView:
    """A query whose result is persisted as a table and updated only on refresh.

    A SQL ``query`` is stored as the view ``<name>__definition``, so any session can
    :meth:`open` and refresh it. A Python callable is only available to the program defining it.
    """

    lake: Lakehouse
    name: str
    query: str | Callable[[], DataFrame]
    comment: str | None = None
    cluster_by: Sequence[str] = ()

    @staticmethod
    def has_sql(lake: Lakehouse, name: str) -> bool:
        """Return whether the named materialized view has a SQL definition."""
        return lake.exists(f"{name}__definition")

    @classmethod
    def open(cls, lake: Lakehouse, name: str) -> StoredView:
        """Load the named materialized view using the definition from its last refresh."""
        if not cls.has_sql(lake, name):
            raise ValueError(f"{name} is not a stored view with a SQL definition")
        query = lake.describe(f"{name}__definition")["view_text"]
        metadata = lake.describe(name)
        cluster_by = json.loads(
            metadata.get("table_properties", {}).get(CLUSTERING_PROPERTY, "[]")
        )
        return cls(lake, name, query, metadata.get("comment"), cluster_by)

    def refresh(self) -> DataFrame:
        """Recompute the view and return the result. A failure preserves the previous result."""
        is_sql = isinstance(self.query, str)
        table = Table(self.lake, self.name)
        df = self.lake.spark.sql(self.query) if is_sql else self.query()
        if self.cluster_by:
            # Salt with the row hash so a skewed clustering key can span several files.
            sort_cols = quote_columns(self.cluster_by)
            row_hash = xxhash64(*quote_columns(df.columns))
            df = df.repartitionByRange(*sort_cols, row_hash).sortWithinPartitions(
                *sort_cols
            )
        table.replace(df, self.comment)
        if is_sql:
            publish_view(self.lake, f"{self.name}__definition", self.query)
        else:
            self.lake.spark.sql(f"DROP VIEW IF EXISTS {table.identifier}__definition")
        if self.cluster_by:
            table.set_properties(
                {CLUSTERING_PROPERTY: json.dumps(list(self.cluster_by))}
            )
        return self.read()

    def read(self) -> DataFrame:
        """Read the result of the last refresh."""
        return self.lake.read(self.name)
