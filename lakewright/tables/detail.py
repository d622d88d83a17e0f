"""Column and storage statistics for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    lit,
    zeroifnull,
)

from lakewright.operators.quality import null_counts
from lakewright.tables.kinds import StoredTable


def describe_table(table: StoredTable) -> DataFrame:
    """Return each column's position, type and null count, plus total rows, files and bytes."""
    df = table.read()
    file_count, size_bytes = (
        table.data_files().agg(count("*"), zeroifnull(F.sum("size_bytes"))).collect()[0]
    )
    column_names, data_types = map(list, zip(*df.dtypes))
    column_no = array_position(lit(column_names), col("column_name")).cast("int")
    return null_counts(df, column_names).select(
        "column_name",
        column_no.alias("column_no"),
        element_at(lit(data_types), column_no).alias("data_type"),
        "null_rows",
        col("total_rows").alias("row_count"),
        lit(file_count).cast("bigint").alias("file_count"),
        lit(size_bytes).cast("bigint").alias("size_bytes"),
    )
