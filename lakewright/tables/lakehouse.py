"""Three-level names (``catalog.schema.table``) on top of Spark's two-level session catalog."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lakewright import scratch
from lakewright.sqltext import properties_sql
from lakewright.streaming.intake import build_file_stream_options

# Catalog and schema names are joined with a double underscore, so they must not contain one.
_NAMESPACE_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")
_OBJECT_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


@dataclass(frozen=True)
class Lakehouse:
    """A set of catalogs whose tables and stream checkpoints share one ``root`` directory.

    ``dev.silver.sales`` maps to the Spark table ``dev__silver.sales``. Missing name parts default
    to ``catalog`` and ``schema``. ``tenant`` isolates lakehouses that share a metastore.
    """

    spark: SparkSession
    root: str
    catalog: str = "dev"
    schema: str = "retail"
    tenant: str = ""

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in scratch space. Its files are deleted on application exit."""
        return cls(
            spark,
            scratch.create_scratch_dir(spark),
            tenant=f"sandbox_{uuid.uuid4().hex[:12]}",
        )

    def use(self, catalog: str | None = None, schema: str | None = None) -> Lakehouse:
        """Return a copy with a different default catalog or schema."""
        return replace(
            self, catalog=catalog or self.catalog, schema=schema or self.schema
        )

    def resolve(self, name: str) -> str:
        """Resolve a one-, two- or three-part name to a Spark identifier safe to embed in SQL."""
        parts = name.lower().split(".")
        *namespace, object_name = [self.catalog.lower(), self.schema.lower()][
            : 3 - len(parts)
        ] + parts
        namespace = [self.tenant.lower(), *namespace] if self.tenant else namespace
        is_valid = all(
            map(_NAMESPACE_PATTERN.fullmatch, namespace)
        ) and _OBJECT_NAME_PATTERN.fullmatch(object_name)
        if len(parts) > 3 or not is_valid:
            raise ValueError(f"not a valid [[catalog.]schema.]name: {name!r}")
        return f"{'__'.join(namespace)}.{object_name}"

    def prepare(self, name: str) -> str:
        """Create the parent schema of ``name`` if needed and return the resolved identifier."""
        identifier = self.resolve(name)
        database = identifier.partition(".")[0]
        if not self.spark.catalog.databaseExists(database):
            location = f"{self.root}/{database}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?", [location]
            )
        return identifier

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.resolve(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.resolve(name))

    def read_stream(self, name: str, **options: object) -> DataFrame:
        """Read an append-only table as a stream."""
        reader = self.spark.readStream.options(
            **build_file_stream_options(self.spark, options)
        )
        return reader.table(self.resolve(name))

    def query(self, sql: str, tables: Mapping[str, str], **values: object) -> DataFrame:
        """Run parameterized SQL, with tables as ``IDENTIFIER(:name)`` and values as ``:name``.

        Both are bound as parameters and are never interpolated into the query text.
        """
        identifiers = {
            parameter: self.resolve(name) for parameter, name in tables.items()
        }
        return self.spark.sql(sql, {**identifiers, **values})

    def describe(self, name: str) -> dict:
        """Return catalog metadata for a table or view: columns, comment, location and properties."""
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.resolve(name)} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties."""
        return self.describe(name).get("table_properties", {})

    def set_properties(self, name: str, properties: Mapping[str, object]) -> None:
        """Set table properties in a single catalog update."""
        self.spark.sql(
            f"ALTER TABLE {self.resolve(name)} SET {properties_sql(properties)}"
        )

    def names_starting_with(self, prefix: str) -> list[str]:
        """List a schema's tables and views that start with ``prefix``, qualified the same way."""
        database, table_prefix = self.resolve(prefix).split(".")
        if not self.spark.catalog.databaseExists(database):
            return []
        tables = self.spark.sql(
            f"SHOW TABLES IN {database} LIKE '{table_prefix}*'"
        ).collect()
        return sorted(
            prefix + row.tableName[len(table_prefix) :]
            for row in tables
            if not row.isTemporary
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to the named table."""
        return f"{self.root}/checkpoints/{self.resolve(name)}"
