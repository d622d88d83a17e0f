"""A named Parquet table that supports atomic overwrites."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructField, StructType

from lakewright import filesystem
from lakewright.operators.schema import conform_to_schema, type_sql
from lakewright.sqltext import as_schema, col, literal_rows, quote, text_literal
from lakewright.tables.lakehouse import Lakehouse

WRITE_MODES = ("error", "ignore", "append", "overwrite", "replace")
CLUSTERING_PROPERTY = "clustering_columns"
REQUIRED_PROPERTY = "required_columns"

Transform = Callable[[DataFrame], DataFrame]


class TableExistsError(ValueError):
    """Raised when a write in ``error`` mode targets an existing table."""


def build_columns_ddl(schema: StructType) -> str:
    """Build the column definitions for ``CREATE TABLE``, including comments."""
    definitions = []
    for field in schema:
        comment = field.metadata.get("comment")
        comment_clause = f" COMMENT {text_literal(comment)}" if comment else ""
        definitions.append(
            f"{quote(field.name)} {type_sql(field.dataType)}{comment_clause}"
        )
    return ", ".join(definitions)


def align_to_schema(
    df: DataFrame,
    schema: StructType,
    table_name: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reorder and cast columns to match ``schema``, allowing missing columns but not extra ones.

    The write job fails without storing anything if a cast would alter a value, or if a column
    marked as required in ``properties`` contains a null.
    """
    target_columns = {name.lower() for name in schema.names}
    extra_columns = [name for name in df.columns if name.lower() not in target_columns]
    if extra_columns:
        raise ValueError(f"table {table_name} has no columns {extra_columns}")
    required_columns = filter(
        None, (properties or {}).get(REQUIRED_PROPERTY, "").split(",")
    )
    null_checks = {
        name: coalesce(
            col(name), raise_error(f"column {name} of {table_name} may not be null")
        )
        for name in required_columns
    }
    aligned_df = conform_to_schema(df, schema, exact=True)
    return aligned_df.withColumns(null_checks) if null_checks else aligned_df


class Table:
    """A standard Spark table with support for atomic overwrites.

    Spark's built-in overwrite deletes the old files before writing the new ones and cannot read
    from the table being overwritten. Here, a managed backing table, ``<name>__data_<id>``, owns the
    files, and ``<name>`` points to its location. An overwrite stages data in a new backing table,
    swaps the location in a single catalog update, then drops the old backing table. An interruption
    leaves either the old or the new data, and the next overwrite drops any orphaned backing tables.

    Assumes a single writer. Tables with a custom location and tables created by other tools can be
    read, appended to and dropped, but their files are never replaced.
    """

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self.lake = lake
        self.name = name
        self.identifier = lake.resolve(name)
        self.spark = lake.spark

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.lake.exists(self.name)

    def read(self) -> DataFrame:
        """Read the table's current data."""
        return self.lake.read(self.name)

    @contextmanager
    def new_rows(self, reader_name: str) -> Iterator[DataFrame]:
        """Yield a streaming DataFrame for the reader. The table must then remain append-only."""
        yield self.lake.read_stream(self.name)

    def data_files(self) -> DataFrame:
        """Return the current data files and their sizes. For a view, return its input files."""
        location = self.lake.describe(self.name).get("location")
        paths = [location] if location else map(unquote, self.read().inputFiles())
        return filesystem.list_files(
            self.spark, [filesystem.escape_glob(path) for path in paths]
        )

    def location(self) -> str:
        """Return the table's current storage location."""
        return self.lake.describe(self.name)["location"]

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return self.lake.properties(self.name)

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set table properties."""
        self.lake.set_properties(self.name, properties)

    def sibling(self, suffix: str) -> Table:
        """Return the related table ``<name>_<suffix>``, such as the quarantine table."""
        return Table(self.lake, f"{self.name}_{suffix}")

    def create(
        self,
        schema: str | StructType,
        comment: str | None = None,
        location: str | None = None,
    ) -> None:
        """Create the table if it does not exist. Data at a custom ``location`` is kept on drop."""
        if not self.exists():
            schema = as_schema(schema)
            self._declare(
                schema, location or self._new_companion(schema).location(), comment
            )

    def write(self, df: DataFrame, mode: str = "error") -> bool:
        """Write ``df``, creating the table if needed, and return whether the write was performed.

        If the table exists, ``error`` raises, ``ignore`` skips the write, ``append`` adds the rows,
        ``overwrite`` replaces the data, and ``replace`` replaces both the schema and the data.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; choose from {WRITE_MODES}")
        if mode == "replace" or not self.exists():
            self.replace(df)
        elif mode == "error":
            raise TableExistsError(f"table {self.name} already exists")
        elif mode == "ignore":
            return False
        elif mode == "append":
            self.append(df)
        else:
            self.replace_rows(df)
        return True

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Create the table from its schema if needed."""
        self.create(df.schema)
        self._fitted(df).write.insertInto(self.identifier)

    def insert_values(self, values: Iterable[Sequence[object]]) -> None:
        """Insert a small number of literal rows, matching columns by position."""
        self.append(literal_rows(self.spark, values, self.read().schema))

    def add_columns(self, schema: str | StructType) -> None:
        """Add columns to the table. The new columns are null for existing rows."""
        definitions = build_columns_ddl(as_schema(schema))
        self.spark.sql(f"ALTER TABLE {self.identifier} ADD COLUMNS ({definitions})")

    def replace_rows(
        self,
        df: DataFrame,
        operation: str = "overwrite",
        new_fields: Sequence[StructField] = (),
    ) -> None:
        """Overwrite all rows, keeping columns, comments and properties. ``df`` may read the table.

        ``operation`` is recorded in the ``last_rewrite`` table property. ``new_fields`` are written
        with the new data and added to the table schema only after the location swap.
        """
        self._require_own_files()
        staged_table = self._stage(self._fitted(df, new_fields))
        self.spark.sql(
            f"ALTER TABLE {self.identifier} SET LOCATION ?", [staged_table.location()]
        )
        if new_fields:
            self.add_columns(StructType(list(new_fields)))
        self._drop_companions(keep=staged_table.name)
        self.set_properties({"last_rewrite": operation})

    def rewrite(
        self,
        affected: Transform | None,
        change: Transform,
        operation: str,
        new_fields: Sequence[StructField] = (),
    ) -> None:
        """Apply ``change``, which modifies only the ``affected`` rows, or all rows if that is None.

        The table is stored in a single directory, so it is always fully rewritten. For partial
        rewrites, use :class:`lakewright.tables.versioned.VersionedTable`.
        """
        self.replace_rows(change(self.read()), operation, new_fields)

    def replace(self, df: DataFrame, comment: str | None = None) -> None:
        """Create or replace the table with the schema and data of ``df``.

        If the schema changes, the table is dropped and recreated after the new data is staged,
        so it is briefly unavailable.
        """
        if self.exists() and type_sql(self.read().schema) == type_sql(df.schema):
            self.replace_rows(df, "replace")
            if comment:
                self.set_properties({"comment": comment})
            return
        if self.exists():
            self._require_own_files()
        staged_table = self._stage(df)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")
        self._declare(df.schema, staged_table.location(), comment)
        self._drop_companions(keep=staged_table.name)

    def purge(self) -> None:
        """Drop superseded or partially written backing tables left by an interrupted overwrite."""
        self._drop_companions(keep=self._require_own_files())

    def drop(self) -> None:
        """Drop the table. Its data is also deleted unless stored at a custom location."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")
        self._drop_companions(keep=None)

    def _fitted(
        self, df: DataFrame, new_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        target_schema = StructType([*self.read().schema, *new_fields])
        return align_to_schema(df, target_schema, self.name, self.properties())

    def _declare(self, schema: StructType, location: str, comment: str | None) -> None:
        comment_clause = f" COMMENT {text_literal(comment)}" if comment else ""
        self.spark.sql(
            f"CREATE TABLE {self.lake.prepare(self.name)} ({build_columns_ddl(schema)})"
            f" USING parquet LOCATION {text_literal(location)}{comment_clause}"
        )

    def _new_companion(self, schema: StructType) -> Table:
        name = f"{self.name}__data_{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE {self.lake.prepare(name)} ({build_columns_ddl(schema)}) USING parquet"
        )
        return Table(self.lake, name)

    def _stage(self, df: DataFrame) -> Table:
        staged_table = self._new_companion(df.schema)
        df.write.insertInto(staged_table.identifier)
        return staged_table

    def _companions(self) -> list[str]:
        return self.lake.names_starting_with(f"{self.name}__data_")

    def _require_own_files(self) -> str:
        """Return the current backing table's name, or raise ``ValueError`` if there is none."""
        location = self.lake.describe(self.name).get("location")
        for name in self._companions():
            if self.lake.describe(name)["location"] == location:
                return name
        raise ValueError(
            f"the files of table {self.name} are not this library's to replace; "
            "copy its rows into a new table first"
        )

    def _drop_companions(self, keep: str | None) -> None:
        for name in self._companions():
            if name != keep:
                self.spark.sql(f"DROP TABLE {self.lake.resolve(name)} PURGE")
