"""File layout jobs that reduce the data scanned by queries without changing a table's rows."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, count, count_if, lit, shiftleft, xxhash64

from lakewright.operators.ranges import MAX_RANGES, ValueRanges
from lakewright.scratch import materialize
from lakewright.session import temporary_settings
from lakewright.sqltext import col, quote_columns
from lakewright.tables.kinds import StoredTable
from lakewright.tables.table import CLUSTERING_PROPERTY, Table, Transform

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Z-order curve cells per file. More cells let file boundaries follow the curve more closely.
CELLS_PER_FILE = 256
MAX_ZORDER_COLUMNS = 5
METHOD_PROPERTY = "clustering_method"


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Compact files to at most roughly ``target_bytes`` and return whether compaction was needed.

    No shuffle is required: Spark's scan bin-packs the existing files into tasks of the target size,
    and each task writes one file. Tables with at most one small file and no oversized files are
    skipped, as are batches whose files are all well sized. A plain table requires a full rewrite,
    so if it has well-sized files, compaction is deferred until it exceeds twice the ideal count.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    min_bytes = target_bytes // 2 + 1
    max_bytes = 2 * target_bytes
    size = F.col("size_bytes")
    aggs = [
        count_if(size < min_bytes),
        count_if(size > max_bytes),
        count(size),
        F.sum(size),
    ]
    num_small, num_oversized, num_files, total_bytes = (
        table.data_files().agg(*aggs).collect()[0]
    )
    can_defer = (
        num_small < num_files <= 2 * math.ceil((total_bytes or 0) / target_bytes)
    )
    if not num_oversized and (
        num_small < 2 or (isinstance(table, Table) and can_defer)
    ):
        return False
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
    }
    if num_oversized:
        # A scan cannot split a Parquet row group, so split oversized files on write.
        rows_per_file = math.ceil(table.read().count() * target_bytes / total_bytes)
        spark_conf["spark.sql.files.maxRecordsPerFile"] = rows_per_file
    with temporary_settings(table.spark, spark_conf):
        table.rewrite(
            affected=lambda rows: rows.filter(
                ~F.col("_metadata.file_size").between(min_bytes, max_bytes)
            ),
            change=lambda rows: rows,
            operation="compact",
        )
    return True


def cluster(
    table: StoredTable,
    columns: Sequence[str] | None = None,
    min_files: int = 1,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Range-partition and sort a table by ``columns`` into evenly sized files.

    The sort is ascending with nulls first. If ``columns`` is omitted, the table's most recent
    clustering or Z-ordering is reapplied.
    """
    if not columns:
        properties = table.properties()
        if CLUSTERING_PROPERTY not in properties:
            raise ValueError(
                f"no clustering columns are given or recorded for {table.name}"
            )
        layout_fn = zorder if properties.get(METHOD_PROPERTY) == "zorder" else cluster
        layout_fn(
            table, json.loads(properties[CLUSTERING_PROPERTY]), min_files, target_bytes
        )
        return
    num_files = _target_file_count(table.data_files(), min_files, target_bytes)
    _rewrite_with_layout(
        table,
        "cluster",
        columns,
        lambda rows: _partition_by_range(rows, quote_columns(columns), num_files),
    )


def zorder(
    table: StoredTable,
    columns: Sequence[str],
    min_files: int = 1,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Z-order a table by ``columns`` so that a filter on any of them can skip most files.

    The curve is computed over each column's *rank*, which weights the columns equally regardless
    of their types, gaps or skew. A single column falls back to a plain sort.
    """
    if not 1 <= len(columns) <= MAX_ZORDER_COLUMNS:
        raise ValueError(f"name between 1 and {MAX_ZORDER_COLUMNS} columns")
    num_files = _target_file_count(table.data_files(), min_files, target_bytes)
    _rewrite_with_layout(
        table,
        "zorder",
        columns,
        lambda rows: _partition_by_zorder(rows, columns, num_files),
    )


def apply_table_layout(
    table: StoredTable, rows: DataFrame, default_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply the table's most recent clustering or Z-ordering to ``rows`` before a write.

    If no layout is recorded, cluster by ``default_columns``, or return the rows unchanged if none
    are given. The rows are materialized first so that range sampling does not recompute them.
    """
    properties = table.properties()
    columns = json.loads(properties.get(CLUSTERING_PROPERTY, "[]")) or default_columns
    if not columns:
        return rows
    rows = materialize(rows)
    files_df = rows.selectExpr(
        "_metadata.file_name", "_metadata.file_size AS size_bytes"
    ).distinct()
    num_files = _target_file_count(files_df, 1, TARGET_FILE_BYTES)
    if properties.get(METHOD_PROPERTY) == "zorder":
        return _partition_by_zorder(rows, columns, num_files)
    return _partition_by_range(rows, quote_columns(columns), num_files)


def _rewrite_with_layout(
    table: StoredTable, method: str, columns: Sequence[str], order: Transform
) -> None:
    table.rewrite(None, order, method)
    table.set_properties(
        {CLUSTERING_PROPERTY: json.dumps(list(columns)), METHOD_PROPERTY: method}
    )


def _partition_by_zorder(
    rows: DataFrame, columns: Sequence[str], files: int
) -> DataFrame:
    if len(columns) == 1:
        return _partition_by_range(rows, quote_columns(columns), files)
    target_bits = math.ceil(math.log2(files * CELLS_PER_FILE) / len(columns))
    bits = min(target_bits, MAX_RANGES.bit_length() - 1)
    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    for rank_col, name, ranges in zip(
        rank_cols, columns, ValueRanges.of(rows, columns, 1 << bits)
    ):
        rows = ranges.with_last_holding(rows, col(name), rank_col)
    zvalue_df = rows.withColumn("_curve", _interleave_bits(rank_cols, bits)).drop(
        *rank_cols
    )
    return _partition_by_range(zvalue_df, ["_curve"], files).drop("_curve")


def read_with_file_name(table: StoredTable) -> DataFrame:
    """Read the table with a ``data_file`` column containing each row's source file name."""
    return table.read().withColumn("data_file", F.col("_metadata.file_name"))


def _target_file_count(files_df: DataFrame, min_files: int, target_bytes: int) -> int:
    total_bytes = files_df.agg(F.sum("size_bytes")).collect()[0][0] or 0
    return max(min_files, math.ceil(total_bytes / target_bytes), 1)


def _interleave_bits(numbers: Sequence[str], bits: int) -> Column:
    shifted_bits = [
        shiftleft(bit_get(column, lit(bit)).cast("bigint"), bit * len(numbers) + offset)
        for offset, column in enumerate(numbers)
        for bit in range(bits)
    ]
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted_bits)


def _partition_by_range(rows: DataFrame, order: Sequence[str], files: int) -> DataFrame:
    """Range-partition rows from a file scan into ``files`` evenly sized, sorted partitions.

    A hash of the source file name and row index breaks ties. This spreads hot keys, and even
    duplicate rows, across files. Unlike a random salt, it is deterministic across task retries.
    """
    salted_df = rows.withColumn(
        "_place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    partitioned_df = salted_df.repartitionByRange(files, *order, "_place")
    return partitioned_df.drop("_place").sortWithinPartitions(*order)
