"""A table that is written in batches and partitioned by batch ID."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from lakewright import filesystem
from lakewright.session import temporary_settings
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Transform, build_columns_ddl, align_to_schema

BATCH_COLUMN = "load_batch"
# About 4 GB at the typical file size. This is the minimum rewritten by a single-row change.
FILES_PER_BATCH = 32


class OutOfOrderBatchError(RuntimeError):
    """Raised when a stream goes back to an earlier batch ID, e.g. after losing its checkpoint."""

    def __init__(self, table: str, batch_id: int, last_batch_id: int) -> None:
        super().__init__(
            f"batch {batch_id} for {table} comes after {last_batch_id}; is the checkpoint lost?"
        )


def batch_number() -> Column:
    """Return the batch ID partition column, for use in :meth:`BatchTable.read` filters."""
    return col(BATCH_COLUMN)


def batch_condition(batch_ids: Collection[int]) -> str:
    """Build a SQL predicate for the batches: an IN list, or a range minus its gaps if shorter."""
    if not batch_ids:
        return "false"
    min_id, max_id = min(batch_ids), max(batch_ids)
    if max_id - min_id >= 2 * len(batch_ids):
        return f"({BATCH_COLUMN} IN ({', '.join(map(str, sorted(batch_ids)))}))"
    gaps = ", ".join(map(str, sorted(set(range(min_id, max_id)) - set(batch_ids))))
    return f"({BATCH_COLUMN} BETWEEN {min_id} AND {max_id}{gaps and f' AND {BATCH_COLUMN} NOT IN ({gaps})'})"


class BatchTable:
    """A managed Parquet table partitioned by ``load_batch``.

    Rewriting a batch overwrites it, so replaying a job after a failure creates no duplicates.
    """

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self.lake = lake
        self.name = name
        self.identifier = lake.resolve(name)
        self.spark = lake.spark

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.lake.exists(self.name)

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE {self.lake.prepare(self.name)} ({build_columns_ddl(schema)})"
                f" USING parquet PARTITIONED BY ({BATCH_COLUMN} bigint)"
            )

    def read(self, batch_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by a predicate on :func:`batch_number`."""
        df = self.lake.read(self.name)
        return (df if batch_filter is None else df.filter(batch_filter)).drop(
            BATCH_COLUMN
        )

    def only(self, batch_ids: Collection[int]) -> DataFrame:
        """Read only the given batches."""
        return self.read(expr(batch_condition(batch_ids)))

    def holding(
        self, row_filter: Transform | None, batch_ids: Collection[int]
    ) -> set[int]:
        """Return the ``batch_ids`` with a row matching ``row_filter``, or all if it is None."""
        if row_filter is None:
            return set(batch_ids)
        matched_df = row_filter(
            self.lake.read(self.name).filter(batch_condition(batch_ids))
        )
        return {row[0] for row in matched_df.select(BATCH_COLUMN).distinct().collect()}

    def numbers(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return sorted(int(row[0].partition("=")[2]) for row in partitions)

    def data_files(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """List data files and their sizes for the given batches, or for all by default."""
        location = filesystem.escape_glob(self._location)
        if batch_ids is None:
            return filesystem.list_files(
                self.spark, [location], recursiveFileLookup=True
            )
        return filesystem.list_files(
            self.spark, [f"{location}/{BATCH_COLUMN}={n}" for n in batch_ids]
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, which is visible only once all files are written."""
        self.create(df.schema)
        aligned_df = align_to_schema(df, self.read().schema, self.name)
        aligned_df.write.mode("overwrite").parquet(
            f"{self._location}/{BATCH_COLUMN}={batch_id}"
        )
        self._register([batch_id])

    def write_next(self, batch_id: int, df: DataFrame) -> None:
        """Write a streaming batch like :meth:`write`, rejecting IDs older than the latest one."""
        last_batch_id = max(self.numbers(), default=batch_id)
        if batch_id < last_batch_id:
            raise OutOfOrderBatchError(self.name, batch_id, last_batch_id)
        self.write(batch_id, df)

    def write_from(
        self,
        first_batch_id: int,
        df: DataFrame,
        batch_id_col: Column,
        added_fields: Sequence[StructField] = (),
    ) -> set[int]:
        """Replace all batches from ``first_batch_id`` onward using :meth:`write_many`."""
        return self.write_many(
            range(first_batch_id, 2**63), df, batch_id_col, added_fields
        )

    def write_many(
        self,
        batch_range: range,
        df: DataFrame,
        batch_id_col: Column,
        added_fields: Sequence[StructField] = (),
    ) -> set[int]:
        """Replace all batches in ``batch_range`` in one job and return the batch IDs written.

        ``batch_id_col`` assigns each row to a batch. Row order within each task is preserved. The
        files also include ``added_fields``, which are not yet part of the table schema.
        """
        self.create(df.schema)
        self.clear(batch_range)
        metadata = self.lake.describe(self.name)
        schema = StructType([*self.read().schema, *added_fields])
        aligned_df = align_to_schema(
            df, schema, self.name, metadata.get("table_properties")
        )
        writer = (
            aligned_df.withColumn(BATCH_COLUMN, batch_id_col)
            .write.mode("append")
            .partitionBy(BATCH_COLUMN)
        )
        # Concurrent file writers let Spark skip sorting the rows by batch before writing.
        with temporary_settings(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": 4}
        ):
            writer.parquet(metadata["location"])
        return self._register_folders(batch_range)

    def clear(self, batch_range: range) -> None:
        """Drop the batches in ``batch_range``, including any an interrupted job never registered."""
        self.drop_batches(self._register_folders(batch_range))

    def drop_batches(self, batch_ids: Iterable[int]) -> None:
        """Drop the given batch partitions and purge their files."""
        partitions = ", ".join(f"PARTITION ({BATCH_COLUMN} = {n})" for n in batch_ids)
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {partitions} PURGE"
            )

    def _register_folders(self, batch_range: range) -> set[int]:
        pattern = f"{filesystem.escape_glob(self._location)}/{BATCH_COLUMN}=*"
        discovered_ids = (
            int(path.rpartition("=")[2])
            for path in filesystem.glob(self.spark, pattern)
        )
        batch_ids = {batch_id for batch_id in discovered_ids if batch_id in batch_range}
        self._register(batch_ids)
        return batch_ids

    def _register(self, batch_ids: Iterable[int]) -> None:
        partitions = " ".join(f"PARTITION ({BATCH_COLUMN} = {n})" for n in batch_ids)
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {partitions}"
            )

    @cached_property
    def _location(self) -> str:
        return self.lake.describe(self.name)["location"]
