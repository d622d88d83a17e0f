"""File exports for downstream systems and spreadsheet users."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakewright import filesystem
from lakewright.functions.cells import escape_formula
from lakewright.operators.schema import conform_to_schema
from lakewright.sqltext import col

# Options for standard, lossless CSV. By default Spark trims whitespace, escapes quotes with a
# backslash and truncates timestamps to milliseconds.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMAT_OPTIONS = {
    # Quoting all fields preserves carriage returns and rows whose only field is empty.
    "csv": {**LOSSLESS_CSV_OPTIONS, "quoteAll": "true", "multiLine": "true"},
    "json": {"ignoreNullFields": "false"},
}

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")
_JSON_STRING_TYPES = (DateType, TimestampType, TimestampNTZType, DecimalType)
_NESTED_TYPES = (StructType, ArrayType, MapType)


class ExportError(ValueError):
    """Raised when an export fails validation, before anything is written."""


class Export:
    """An export at ``directory/name``, written in parallel as CSV or JSON Lines files.

    CSV files have headers, and strings are escaped to prevent spreadsheet formula injection. JSON
    records include null fields and store dates and decimals as strings. A small manifest next to
    the directory identifies it as an export and records its schema.
    """

    def __init__(
        self, spark: SparkSession, directory: str, name: str, file_type: str
    ) -> None:
        if file_type not in FORMAT_OPTIONS:
            raise ExportError(
                f"unsupported file type {file_type!r}; choose from {[*FORMAT_OPTIONS]}"
            )
        if name in ("", ".") or any(part in name for part in ("/", "\\", "..")):
            raise ExportError(
                f"an export's name must be a plain folder name, not {name!r}"
            )
        if not directory:
            raise ExportError("an export needs a directory")
        self.spark = spark
        self.file_type = file_type
        self.path = f"{directory.rstrip('/')}/{name}"
        self._manifest_path = f"{directory.rstrip('/')}/_{name}.export.json"
        self._options = FORMAT_OPTIONS[file_type]

    def write(self, df: DataFrame, max_rows: int | None = None) -> None:
        """Write ``df``, overwriting an existing export but never an unrelated directory.

        The new files are written to a sibling staging directory first, so a failure during staging
        leaves the existing export intact.
        """
        if self._earlier_export() and set(df.inputFiles()) & set(self._stored_files()):
            raise ExportError(
                f"{self.path} cannot be replaced by rows that are read from it"
            )
        self._check_room(df, 0, max_rows)
        output_df = self._as_cells(df)
        manifest = {"file_type": self.file_type, "schema": output_df.schema.jsonValue()}
        staging = filesystem.TemporaryFolder(self.spark, self.path.rpartition("/")[0])
        try:
            output_df.write.save(
                staging.path, self.file_type, "append", **self._options
            )
            staged_files = filesystem.glob(
                self.spark, f"{filesystem.escape_glob(staging.path)}/part-*"
            )
            filesystem.write_text(self.spark, self._manifest_path, json.dumps(manifest))
            # An empty partitioned overwrite clears the directory without writing any data files.
            empty_df = self.spark.range(0).withColumn("partition", lit(0))
            empty_df.write.partitionBy("partition").save(
                self.path, self.file_type, "overwrite"
            )
            moves = [(file, file.rpartition("/")[2]) for file in staged_files]
            filesystem.move_files(self.spark, self.path, moves)
        finally:
            staging.remove()

    def append(self, df: DataFrame, max_rows: int | None = None) -> None:
        """Append rows with the same columns as the export, reordering the columns to match.

        The append is rejected if the total row count would exceed ``max_rows``. If casting a value
        to its column's type would change it, the append fails without adding any rows.
        """
        if not self._earlier_export():
            self.write(df, max_rows)
            return
        existing_df = self.read()
        if sorted(df.columns) != sorted(existing_df.columns):
            raise ExportError(
                f"{self.path} has the columns {existing_df.columns}, not {df.columns}"
            )
        if max_rows is not None:
            self._check_room(df, existing_df.count(), max_rows)
        output_df = conform_to_schema(
            self._as_cells(df), existing_df.schema, exact=True
        )
        output_df.write.save(self.path, self.file_type, "append", **self._options)

    def read(self) -> DataFrame:
        """Read the exported rows. In CSV exports, empty strings are read back as null."""
        manifest = json.loads(filesystem.read_text(self.spark, self._manifest_path))
        if manifest["file_type"] != self.file_type:
            raise ExportError(f"{self.path} is a {manifest['file_type']} export")
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.load(
            filesystem.escape_glob(self.path), self.file_type, **self._options
        )

    def _earlier_export(self) -> bool:
        """Return whether an export exists at the path. Raise if the path holds anything else."""
        if not filesystem.exists(self.spark, self.path):
            return False
        names = filesystem.list_entry_names(self.spark, self.path)
        has_only_spark_output = all(
            name.startswith(_SPARK_OUTPUT_PREFIXES) for name in names
        )
        if not (
            has_only_spark_output and filesystem.exists(self.spark, self._manifest_path)
        ):
            raise ExportError(f"{self.path} exists and is not an earlier export")
        return True

    def _stored_files(self) -> list[str]:
        return filesystem.list_files(
            self.spark, [filesystem.escape_glob(self.path)]
        ).inputFiles()

    def _check_room(
        self, df: DataFrame, existing_count: int, max_rows: int | None
    ) -> None:
        if max_rows is not None and existing_count + df.count() > max_rows:
            raise ExportError(f"{self.path} would pass its cap of {max_rows:,} rows")

    def _as_cells(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[self._as_cell(field).alias(field.name) for field in df.schema]
        )

    def _as_cell(self, field: StructField) -> Column:
        value = col(field.name)
        if self.file_type == "json":
            return (
                value.cast("string")
                if isinstance(field.dataType, _JSON_STRING_TYPES)
                else value
            )
        if isinstance(field.dataType, _NESTED_TYPES):
            return to_json(value)
        return (
            escape_formula(value) if isinstance(field.dataType, StringType) else value
        )
