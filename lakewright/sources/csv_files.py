"""Read CSV files with differing headers.

Spark takes the column names from one file and reads all others by position, which silently puts
values in the wrong columns when a header changes. Here files are grouped by header, each group is
read with Spark's built-in reader, and the groups are unioned by name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    decode,
    min_by,
    monotonically_increasing_id,
    struct,
    trim,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakewright import filesystem
from lakewright.session import parallelism, clone_session, temporary_settings
from lakewright.sources.records import MALFORMED_COLUMN, source_metadata_column

Header = tuple[str, ...]

# Standard CSV escapes a quote by doubling it, whereas Spark expects a backslash by default.
CSV_DIALECT = {"header": "true", "escape": '"'}
# Launching a task just to read a header costs more than scanning a small file in full. This
# overhead matters when there are many small files per core.
SMALL_FILE_BYTES = 1 << 20
FEW_FILES_PER_TASK = 16

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
}


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def group_paths_by_header(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> dict[Header, Sequence[str]]:
    """Map each header to the paths to read, leaving ``paths`` unexpanded if all headers match."""
    first_lines = _FirstLines(spark, paths, options)
    if (
        first_lines.are_many
        and len(distinct_lines := first_lines.distinct("line")) == 1
    ):
        return {_parse_column_names(distinct_lines[0].line, options): paths}
    groups = first_lines.files_by_header()
    return dict.fromkeys(groups, paths) if len(groups) == 1 else groups


def files_by_header(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> dict[Header, Sequence[str]]:
    """Group files by header, ordering the groups by their first file path.

    Headers are read on the executors. One row per file is collected to the driver, which is no more
    than Spark itself holds to plan a scan of those files. Option names must be lowercase.
    """
    return _FirstLines(spark, paths, options).files_by_header()


class _FirstLines:
    """Reads the first non-blank, non-comment ``line`` of each ``file_path``."""

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
    ) -> None:
        # Clone the session so another thread's settings cannot pack two files into one task.
        spark, line = clone_session(spark), col("value")
        if "encoding" in options:
            line = decode(line.cast("binary"), options["encoding"])
        raw_df = filesystem.load(
            spark, spark.read.format("text").options(**options), paths
        )
        lines_df = raw_df.filter(
            (col("_metadata.file_block_start") == 0) & (trim(line) != "")
        )
        if "comment" in options:
            lines_df = lines_df.filter(~line.startswith(options["comment"]))
        file_count, total_bytes = filesystem.get_scan_size(raw_df)
        self.are_many = file_count > FEW_FILES_PER_TASK * parallelism(spark)
        self._stops_early = (
            not self.are_many or total_bytes > SMALL_FILE_BYTES * file_count
        )
        self._lines = lines_df.select("_metadata.file_path", line.alias("line"))
        self._options = options

    def distinct(self, *columns: str) -> list[Row]:
        if not self._stops_early:
            indexed_df = self._lines.withColumn(
                "read_order", monotonically_increasing_id()
            )
            headers_df = indexed_df.groupBy("file_path").agg(
                min_by("line", "read_order").alias("line")
            )
            return headers_df.select(*columns).distinct().collect()
        # The limit stops each file's task after one row, and the observation collects those rows.
        observation = Observation()
        observed_df = self._lines.observe(
            observation, collect_set(struct(*columns)).alias("rows")
        )
        with temporary_settings(observed_df.sparkSession, _ONE_TASK_PER_FILE):
            return observation.get["rows"] if observed_df.limit(1).count() else []

    def files_by_header(self) -> dict[Header, Sequence[str]]:
        groups = defaultdict(list)
        for path, line in sorted(self.distinct("file_path", "line")):
            groups[_parse_column_names(line, self._options)].append(
                filesystem.escape_glob(unquote(path))
            )
        return dict(groups)


def _parse_column_names(line: str, options: Mapping[str, str]) -> Header:
    """Parse column names, using ``_c<position>`` if empty, duplicated or there is no header."""
    separator = options.get("sep", options.get("delimiter", ",")).replace("\\t", "\t")
    (fields,) = csv.reader(
        [line], delimiter=separator, quotechar=options.get("quote", '"') or None
    )
    has_header = options.get("header", "true").lower() == "true"
    names: dict[str, str] = {}
    for position, field in enumerate(fields):
        name = (
            field
            if has_header and field and field.lower() not in names
            else f"_c{position}"
        )
        names[name.lower()] = name
    return tuple(names.values())


def scan_csv(
    spark: SparkSession,
    groups: Mapping[Header, Sequence[str]],
    options: Mapping[str, str],
) -> list[DataFrame]:
    """Read each header group as string columns. With no groups, return one empty DataFrame."""
    csv_options = {
        **CSV_DIALECT,
        **options,
        "columnnameofcorruptrecord": MALFORMED_COLUMN,
    }
    dfs = []
    for header, files in (groups or {(): []}).items():
        reader = spark.read.format("csv").options(**csv_options)
        df = filesystem.load(
            spark,
            reader.schema(build_string_schema([*header, MALFORMED_COLUMN])),
            files,
        )
        dfs.append(df.select("*", source_metadata_column()))
    return dfs
