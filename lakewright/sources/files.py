"""Common entry point for reading files from the landing zone."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright import filesystem
from lakewright.operators.rows import union_by_name
from lakewright.operators.schema import cast_with_rescued_data
from lakewright.sources.csv_files import (
    CSV_DIALECT,
    files_by_header,
    group_paths_by_header,
    scan_csv,
    build_string_schema,
)
from lakewright.sources.inference import (
    resolve_column_types,
    count_value_kinds,
    infer_schema,
)
from lakewright.sources.json_files import JsonFiles
from lakewright.sources.records import (
    MALFORMED_COLUMN,
    PART_FILE_PATTERN,
    SOURCE_COLUMN,
    Records,
    source_metadata_column,
)
from lakewright.sqltext import as_schema, literal_rows
from lakewright.streaming.intake import build_file_stream_options

FORMAT_BY_EXTENSION = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "orc": "orc",
    "parquet": "parquet",
}
COMPRESSION_EXTENSIONS = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")


def normalize_reader_options(options: Mapping[str, object]) -> dict[str, str]:
    """Lowercase option names, convert values to strings and default to recursive file lookup."""
    normalized = {
        name.lower(): str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in options.items()
    }
    return {"recursivefilelookup": "true", **normalized}


def read_files(
    spark: SparkSession,
    path: str | Sequence[str],
    file_format: str | None = None,
    infer_types: bool = True,
    hints: str | StructType | None = None,
    **options: object,
) -> Records:
    """Read a file, a directory or a list of paths. A missing path raises an error.

    Args:
        file_format: csv, json, orc or parquet. Inferred from the file extensions by default.
        infer_types: Whether to infer CSV column types instead of leaving them as strings. CSV
            fields are mapped to columns using each file's own header.
        hints: Schema hints for the columns the caller relies on. These columns are present even if
            no file contains them, and values that cannot be cast go to ``rescued_data``.
        options: Options passed to Spark's reader, such as ``multiLine`` or ``sep``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if not paths or not all(paths):
        raise ValueError("a path is required")
    read_options = normalize_reader_options(options)
    files_df = filesystem.list_files(spark, paths, **read_options)
    file_format = file_format or _infer_format(files_df)
    untyped_columns: Sequence[str] = ()
    if file_format == "csv":
        raw_df = union_by_name(
            scan_csv(
                spark, group_paths_by_header(spark, paths, read_options), read_options
            )
        )
    elif file_format == "json":
        json_files = JsonFiles(spark, paths, read_options)
        raw_df = json_files.scan()
        untyped_columns = json_files.untyped
    elif file_format in FORMAT_BY_EXTENSION.values():
        reader = spark.read.format(file_format).options(
            **{"mergeSchema": True, **options}
        )
        raw_df = reader.load(paths).select("*", source_metadata_column())
        raw_df = raw_df.selectExpr("*", f"CAST(NULL AS STRING) AS {MALFORMED_COLUMN}")
    else:
        raise ValueError(f"unsupported file format {file_format!r}")

    records = Records(raw_df, files_df, file_format, untyped_columns)
    should_infer = file_format == "csv" and infer_types
    if not should_infer and not hints:
        return records
    schema = (
        infer_schema(records.rows(), hints) if should_infer else records.rows().schema
    )
    fields = {
        field.name.lower(): field
        for field in [*schema, *as_schema(hints or StructType())]
    }
    return records.typed(StructType(list(fields.values())), bool(hints), exponents=True)


def _infer_format(files_df: DataFrame) -> str:
    extensions = set()
    for path in files_df.inputFiles():
        *parts, suffix = path.rpartition("/")[2].lower().split(".")
        extensions.add(
            parts[-1] if parts and suffix in COMPRESSION_EXTENSIONS else suffix
        )
    formats = {FORMAT_BY_EXTENSION.get(extension) for extension in extensions}
    if len(formats) != 1 or None in formats:
        raise ValueError(
            f"cannot tell the format from the extensions {sorted(extensions)}"
        )
    return formats.pop()


def describe_csv_columns(
    spark: SparkSession, path: str, **options: object
) -> DataFrame:
    """Return the inferred type, file count and non-null count of each column in any CSV header.

    Only portable types are inferred: int, bigint, double, date and string.
    """
    read_options = normalize_reader_options(options)
    groups = files_by_header(spark, [path], read_options)
    file_counts: Counter[str] = Counter()
    for header, files in groups.items():
        file_counts.update(
            dict.fromkeys(
                header, len({re.sub(PART_FILE_PATTERN, "", file) for file in files})
            )
        )
    columns_df = literal_rows(
        spark, file_counts.items(), "column_name string, file_count bigint"
    )
    dfs = scan_csv(spark, groups, read_options)
    kind_counts_df = union_by_name(
        count_value_kinds(df.drop(SOURCE_COLUMN, MALFORMED_COLUMN)) for df in dfs
    )
    return (
        columns_df.join(
            resolve_column_types(kind_counts_df, plain_only=True), "column_name", "left"
        )
        .fillna({"inferred_type": "string", "filled_values": 0})
        .select("column_name", "inferred_type", "file_count", "filled_values")
    )


def stream_csv(
    spark: SparkSession, directory: str, schema: str | StructType, **options: object
) -> DataFrame:
    """Stream a CSV directory with an explicit schema, adding ``rescued_data`` and ``file_name``.

    A file whose header does not match the schema fails the stream instead of being read by
    position. To handle schema drift, use :class:`lakewright.streaming.ingest.FileLoader`.
    """
    schema = as_schema(schema)
    csv_options = {
        **CSV_DIALECT,
        "enforceschema": "false",
        **normalize_reader_options(options),
    }
    reader = spark.readStream.options(**build_file_stream_options(spark, csv_options))
    raw_df = (
        reader.schema(build_string_schema(schema.names))
        .csv(directory)
        .select("*", "_metadata.file_name")
    )
    return cast_with_rescued_data(raw_df, schema, carry=["file_name"])
