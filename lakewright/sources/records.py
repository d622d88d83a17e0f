"""Results of reading landed files: parsed records, source file metadata and corrupt records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    current_timestamp,
    expr,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lakewright.operators.rows import union_by_name
from lakewright.operators.schema import RESCUED_DATA_COLUMN, cast_with_rescued_data
from lakewright.scratch import materialize
from lakewright.sqltext import col, quote_columns

SOURCE_COLUMN = "_source"
MALFORMED_COLUMN = "_malformed"
AUDIT_COLUMNS = ("ingestion_date", "file_name", "last_modified_ts", "file_path")
# A file that is too large to be written by one task lands as <name>.pieces/<number>/<name>.
PARTS_DIR_SUFFIX = ".pieces"
PART_FILE_PATTERN = r"\.pieces/[0-9]+/[^/]+$"


def source_metadata_column() -> Column:
    """Expose a file scan's hidden ``_metadata`` as a regular column that survives unions."""
    fields = (
        "_metadata.file_path, _metadata.file_name, _metadata.file_modification_time"
    )
    return expr(f"struct({fields}) AS {SOURCE_COLUMN}")


def logical_file_path(path: Column) -> Column:
    """Return ``file_path``, resolving a part file to the path of its logical file."""
    resolved = when(
        path.contains(PARTS_DIR_SUFFIX), regexp_replace(path, PART_FILE_PATTERN, "")
    )
    return resolved.otherwise(path).alias("file_path")


def source_file(field: str) -> Column:
    """Return a record's ``file_path``, ``file_name`` or ``file_modification_time``."""
    value = F.col(SOURCE_COLUMN)[field]
    return logical_file_path(value) if field == "file_path" else value.alias(field)


def audit_columns(loaded_at: datetime | None = None) -> list[Column]:
    """Return the ingestion time (default: now) and the file's name, modification time and path."""
    return [
        (lit(loaded_at) if loaded_at else current_timestamp()).alias("ingestion_date"),
        source_file("file_name"),
        source_file("file_modification_time").alias("last_modified_ts"),
        source_file("file_path"),
    ]


@dataclass(frozen=True)
class Records:
    """Lazily evaluated records from a set of files.

    Attributes:
        scanned: The data columns, source file metadata and the raw text of malformed records.
        files: The source files, including those without records.
        file_format: The format used to read the files.
        untyped: Columns that default to string because they have no values to infer a type from.
    """

    scanned: DataFrame
    files: DataFrame
    file_format: str
    untyped: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the data columns."""
        return [
            name
            for name in self.scanned.columns
            if name not in (SOURCE_COLUMN, MALFORMED_COLUMN)
        ]

    def rows(self, *extra_columns: Column) -> DataFrame:
        """Return the parsed records, with ``extra_columns`` such as :func:`source_file`.

        A CSV line with too few or too many fields is still included: missing fields are null and
        surplus ones are ignored. A data column whose name collides with an extra column is
        prefixed with ``source_``.
        """
        parsed_df = self.scanned.filter(~self._is_unreadable())
        extra_names = (
            {name.lower() for name in parsed_df.select(*extra_columns).columns}
            if extra_columns
            else set()
        )
        used_names = extra_names | {name.lower() for name in self.columns}
        data_columns = quote_columns(self.columns)
        for index, name in enumerate(self.columns):
            if name.lower() in extra_names:
                new_name = name
                while new_name.lower() in used_names:
                    new_name = f"source_{new_name}"
                data_columns[index] = col(name).alias(new_name)
        return parsed_df.select(*data_columns, *extra_columns)

    def unreadable(self) -> DataFrame:
        """Return ``file_path``, ``segment`` and ``content`` for each unparseable line or document.

        A line produces one row, with segment 0. A document is split before each of its objects;
        concatenating ``content`` in segment order, starting at 0, reconstructs it.
        """
        return self.scanned.filter(self._is_unreadable()).select(
            source_file("file_path"),
            self._segment(),
            F.col(MALFORMED_COLUMN).alias("content"),
        )

    def typed(
        self,
        schema: str | StructType,
        keep_rescued: bool = True,
        exponents: bool = False,
    ) -> Records:
        """Cast the records to ``schema``, keeping nonconforming values in ``rescued_data``."""
        typed_df = cast_with_rescued_data(
            self.scanned, schema, [SOURCE_COLUMN, MALFORMED_COLUMN], exponents
        )
        return replace(
            self,
            scanned=typed_df if keep_rescued else typed_df.drop(RESCUED_DATA_COLUMN),
        )

    def per_file(self) -> DataFrame:
        """Count ``good_records``, ``bad_records`` and non-null ``filled_values`` for every file.

        The result is materialized. Spark's CSV reader detects a wrong field count only when it
        reads all fields, so downstream column pruning could otherwise change the counts.
        """
        non_null_count = sum(
            (col(name).isNotNull().cast("int") for name in self.columns), lit(0)
        )
        # Count a malformed document as one bad record, regardless of its number of segments.
        record_stats_df = self.scanned.filter(self._segment() == 0).select(
            source_file("file_path"),
            source_file("file_name"),
            F.col(MALFORMED_COLUMN).isNull().alias("is_good"),
            non_null_count.alias("filled"),
        )
        return materialize(
            union_by_name(
                [
                    record_stats_df,
                    self.files.select(
                        logical_file_path(F.col("file_path")), "file_name"
                    ),
                ]
            )
            .groupBy(
                "file_path", "file_name", lit(self.file_format).alias("file_format")
            )
            .agg(
                count_if("is_good").alias("good_records"),
                count_if(~F.col("is_good")).alias("bad_records"),
                zeroifnull(F.sum("filled")).alias("filled_values"),
            )
        )

    def _segment(self) -> Column:
        segment = (
            F.col(SOURCE_COLUMN)["segment"] if self.file_format == "json" else lit(0)
        )
        return segment.cast("long").alias("segment")

    def _is_unreadable(self) -> Column:
        return (
            lit(False)
            if self.file_format == "csv"
            else F.col(MALFORMED_COLUMN).isNotNull()
        )
