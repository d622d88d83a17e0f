"""An unkeyed, versioned table with time travel."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from lakewright.sqltext import as_schema, literal_rows
from lakewright.tables.batches import (
    BATCH_COLUMN,
    FILES_PER_BATCH,
    BatchTable,
    batch_condition,
)
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table, Transform
from lakewright.tables.version_log import DEFAULT_RETENTION, VersionLog
from lakewright.tables.views import publish_view


class VersionedTable:
    """A table stored as numbered batches, where each version references a set of batches.

    Every write is split into batches of a few dozen files. Reading any version is a
    partition-pruned scan. A delete, merge or compaction rewrites only the affected batches,
    and a restore is metadata-only, so this suits large fact tables. For dimension tables with
    row-level updates, see :class:`lakewright.tables.history.KeyedHistory`.

    The view ``<name>`` exposes the current version to SQL. Assumes a single writer at a time.
    """

    def __init__(
        self, lake: Lakehouse, name: str, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        self.lake = lake
        self.name = name
        self.spark = lake.spark
        self.log = VersionLog(lake, name)
        self._batches = BatchTable(lake, f"{name}__rows")
        self._files_per_batch = files_per_batch

    def create(self, schema: str | StructType) -> None:
        """Create the table at version 0 if it does not exist."""
        self._batches.create(as_schema(schema))
        self._publish()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._batches.only(self.log.latest().batches)

    def as_of_version(self, version_no: int) -> DataFrame:
        """Read the table as of the given version."""
        return self._batches.only(self.log.numbered(version_no).batches)

    def as_of_time(self, timestamp: datetime) -> DataFrame:
        """Read the table as of the given timestamp."""
        return self._batches.only(self.log.at_time(timestamp).batches)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as a new version, creating the table from it if needed."""
        self._commit("append", self.log.latest().batches, df)

    def insert_values(self, values: Iterable[Sequence[object]]) -> None:
        """Append a few literal rows as a new version, matching columns by position."""
        self.append(literal_rows(self.spark, values, self.read().schema))

    def replace_rows(self, df: DataFrame, operation: str = "overwrite") -> None:
        """Overwrite all rows as a new version. ``df`` may read from this table."""
        self._commit(operation, set(), df)

    def rewrite(
        self,
        affected: Transform | None,
        change: Transform,
        operation: str,
        new_columns: Sequence[StructField] = (),
    ) -> None:
        """Apply ``change`` to batches with rows matched by ``affected`` (all batches if None).

        Commits a new version. ``new_columns`` are added to the schema only after it is logged.
        """
        current = self.log.latest().batches
        matched = self._batches.holding(affected, current)
        self._commit(
            operation,
            current - matched,
            change(self._batches.only(matched)),
            new_columns,
        )

    def restore(self, version_no: int) -> None:
        """Restore an earlier version by committing it as a new version."""
        self._commit(f"restore {version_no}", self.log.numbered(version_no).batches)

    def note(self, operation: str) -> None:
        """Commit a no-op version for an operation that changed no rows."""
        self._commit(operation, self.log.latest().batches)

    def expire(
        self, retention: timedelta = DEFAULT_RETENTION, now: datetime | None = None
    ) -> None:
        """Expire versions superseded more than ``retention`` ago and drop unreferenced batches."""
        oldest = self.log.oldest_needed(retention, now)
        if oldest:
            self.log.keep_only(
                [entry for entry in self.log.entries() if entry >= oldest]
            )
            self._publish()
            referenced = set().union(*(entry.batches for entry in self.log.entries()))
            self._batches.drop_batches(set(self._batches.numbers()) - referenced)

    def purge(self) -> None:
        """Expire all but the current version, physically removing deleted rows."""
        self.expire(timedelta(0), now=self.log.latest().committed_at)

    def add_columns(self, schema: str | StructType) -> None:
        """Add columns to the schema. They are null for existing rows in all versions."""
        Table(self.lake, self._batches.name).add_columns(schema)
        self._publish()

    def data_files(self) -> DataFrame:
        """Return the current version's data files and their sizes."""
        return self._batches.data_files(self.log.latest().batches)

    def stored_files(self) -> DataFrame:
        """Return the data files of all retained versions and their sizes."""
        return self._batches.data_files()

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return self.lake.properties(self._batches.name)

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set table properties."""
        self.lake.set_properties(self._batches.name, properties)

    def _commit(
        self,
        operation: str,
        batch_ids: set[int],
        df: DataFrame | None = None,
        new_columns: Sequence[StructField] = (),
    ) -> None:
        """Commit a version referencing ``batch_ids`` plus any new batches written from ``df``."""
        if df is not None:
            range_ends = (
                end for entry in self.log.entries() for _, end in entry.batch_runs
            )
            first_id = max(range_ends, default=0) + 1
            batch_expr = expr(
                f"{first_id} + spark_partition_id() DIV {self._files_per_batch}"
            )
            batch_ids = batch_ids | self._batches.write_from(
                first_id, df, batch_expr, new_columns
            )
        self.log.add([self.log.next_version(operation).made_of(batch_ids)])
        if new_columns:
            self.add_columns(StructType(list(new_columns)))
        else:
            self._publish()

    def _publish(self) -> None:
        predicate = batch_condition(self.log.latest().batches)
        sql = f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM {self._batches.identifier} WHERE {predicate}"
        publish_view(self.lake, self.name, sql)
