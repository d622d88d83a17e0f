"""Exactly-once file ingestion with schema evolution."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from lakewright.filesystem import escape_glob, list_files
from lakewright.operators.rows import union_by_name
from lakewright.sources.files import read_files, normalize_reader_options
from lakewright.sources.inference import infer_schema
from lakewright.sources.records import Records, source_file, logical_file_path
from lakewright.sqltext import as_schema
from lakewright.streaming.intake import build_file_stream_options
from lakewright.streaming.runner import process_stream
from lakewright.tables.batches import BATCH_COLUMN, BatchTable, batch_number
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.streamed import StreamedTable
from lakewright.tables.table import Table

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LEDGER_SCHEMA = (
    "file_path string, size_bytes bigint, row_count bigint, loaded_at timestamp"
)
_HINTS_PROPERTY = "type_hints"
_QUARANTINE_SCHEMA = "file_path string, segment bigint, content string"


class FileLoader:
    """Incrementally loads new files from a folder. Files are identified by path.

    A running stream cannot change its schema, so the stream only discovers files and tracks them
    in its checkpoint. Each micro-batch of files is then read as a batch source, and the target
    schema evolves to match. No schema has to be declared; ``file_name`` and ``file_path`` are added
    to every row. ``<name>_loads`` records each file and its row count, and ``<name>_quarantine``
    stores unparseable records.

    Args:
        file_format: Inferred from the file extension by default.
        infer_types: CSV only. If false, new columns are strings. If true, a new column gets the
            narrowest type that fits its values in all pending files, even if they span several
            batches. Either way, the type is stored with the table and never changes. Later values
            that do not match it go to ``rescued_data``.
        hints: CSV only. Schema hints, as DDL, that override the types above for new columns.
            They are stored with the table and also apply to later runs.
        extra: Additional columns for every row, such as the load date.
        options: Passed through to Spark's reader.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        folder: str,
        file_format: str | None = None,
        infer_types: bool = False,
        hints: str | None = None,
        extra: Sequence[Column] = (),
        **options: object,
    ) -> None:
        self.lake = lake
        self.name = name
        self.folder = folder
        self.file_format = file_format
        self.infer_types = infer_types
        self.hints = hints
        self.extra = extra
        self.options = options
        self._table = StreamedTable(lake, name)
        self._ledger = BatchTable(lake, f"{name}_loads")
        self._quarantine = BatchTable(lake, f"{name}_quarantine")

    def catch_up(self) -> None:
        """Load all new files. The target is unchanged if there are none."""
        self._ledger.create(as_schema(_LEDGER_SCHEMA))
        self._quarantine.create(as_schema(_QUARANTINE_SCHEMA))
        if "segment" not in self._quarantine.read().columns:
            Table(self.lake, self._quarantine.name).add_columns("segment bigint")
        if self.hints:
            self.lake.set_properties(self._ledger.name, {_HINTS_PROPERTY: self.hints})
        file_stream = (
            self.lake.spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(
                **build_file_stream_options(
                    self.lake.spark, normalize_reader_options(self.options)
                )
            )
            .load(self.folder)
            .selectExpr("path", "_metadata.file_path", "length AS size_bytes")
        )
        process_stream(self.lake, self.name, file_stream, self._load)

    def read(self) -> DataFrame:
        """Return all rows loaded so far."""
        return self._table.read()

    def loaded_files(self) -> DataFrame:
        """Return every loaded file with its size, row count, load time and ``load_no``."""
        return self.lake.read(self._ledger.name).withColumnRenamed(
            BATCH_COLUMN, "load_no"
        )

    def quarantined(self) -> DataFrame:
        """Return the unparseable lines and documents, with one row per document segment."""
        return self._quarantine.read()

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(file.path) for file in files_df.select("path").collect()]
        if not paths:
            # Zero-byte files trigger a micro-batch, but Spark does not list them in it.
            return
        records = self._read(paths)
        batch_df = records.rows(
            source_file("file_name"), source_file("file_path"), *self.extra
        )
        # Defer adding an all-null column until it has a value to infer its type from.
        self._table.write(
            batch_id, batch_df.drop(*records.untyped) if records.untyped else batch_df
        )
        if records.file_format == "json":
            self._quarantine.write(batch_id, records.unreadable())
        stats_inputs = [
            self._table.read(batch_number() == batch_id).selectExpr(
                "file_path", "1 AS rows"
            ),
            files_df.select(
                logical_file_path(col("file_path")), "size_bytes", lit(0).alias("rows")
            ),
        ]
        file_stats_df = (
            union_by_name(stats_inputs)
            .groupBy("file_path")
            .agg(
                F.sum("size_bytes").alias("size_bytes"),
                F.sum("rows").alias("row_count"),
            )
        )
        self._ledger.write(
            batch_id, file_stats_df.withColumn("loaded_at", current_timestamp())
        )

    def _read(self, paths: list[str]) -> Records:
        records = self._as_found(paths)
        if records.file_format != "csv":
            return records
        hints = as_schema(
            self.lake.properties(self._ledger.name).get(_HINTS_PROPERTY, StructType())
        )
        if not self.infer_types and not hints:
            return records
        known_fields = {
            field.name.lower(): field for field in [*hints, *self._table.schema()]
        }
        if not self.infer_types:
            known_fields = {
                field.name.lower(): field for field in records.rows().schema
            } | known_fields
        elif any(name.lower() not in known_fields for name in records.columns):
            pending_paths = self._waiting_files() | set(paths)
            raw_records = (
                records
                if len(pending_paths) == len(paths)
                else self._as_found(sorted(pending_paths))
            )
            inferred_schema = infer_schema(
                raw_records.rows(),
                StructType(list(known_fields.values())),
                lasting=True,
            )
            return records.typed(inferred_schema, exponents=True)
        schema = StructType([known_fields[name.lower()] for name in records.columns])
        return records.typed(schema, exponents=True)

    def _as_found(self, paths: list[str]) -> Records:
        spark = self.lake.spark
        return read_files(
            spark, paths, self.file_format, infer_types=False, **self.options
        )

    def _waiting_files(self) -> set[str]:
        """Return the paths of files not yet loaded. Only needed to infer a new column's type."""
        landed_df = list_files(
            self.lake.spark, [self.folder], **normalize_reader_options(self.options)
        )
        landed_df = landed_df.select(
            col("file_path").alias("path"), logical_file_path(col("file_path"))
        )
        pending_df = landed_df.join(
            self._ledger.read(), "file_path", "left_anti"
        ).select("path")
        return {escape_glob(unquote(file.path)) for file in pending_df.collect()}
