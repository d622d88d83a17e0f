"""Detect schema drift in CSV headers between consecutive deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lag,
    length,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    transform,
    try_element_at,
    when,
)

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'


def parse_header_names(header: Column) -> Column:
    """Parse a CSV header line into an array of unquoted column names."""
    fields = regexp_extract_all(concat(header, lit(",")), lit(_CSV_FIELD_PATTERN))

    def unquote_field(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unquoted).otherwise(field)

    return transform(fields, unquote_field)


def detect_header_drift(headers_df: DataFrame) -> DataFrame:
    """Return the columns added, dropped or moved in each delivery, given each file's ``header``.

    Each delivery is compared with the previous one in the same ``folder``. Its columns are the
    union of its files' columns, each at its minimum position. A rename appears as one drop and one
    addition.
    """
    positions_df = (
        headers_df.filter(col("header") != "")
        .select("folder", "delivery", posexplode(parse_header_names(col("header"))))
        .groupBy("folder", "delivery", col("col").alias("column_name"))
        .agg((F.min("pos") + 1).alias("position"))
    )
    position_map = map_from_entries(collect_list(struct("column_name", "position")))
    previous_position_map = lag("new").over(
        Window.partitionBy("folder").orderBy("delivery")
    )
    all_columns = array_union(map_keys("new"), map_keys(coalesce("old", "new")))
    old_pos, new_pos = (
        try_element_at(name, col("column_name")) for name in ("old", "new")
    )
    drift_type = (
        when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "dropped")
        .otherwise("moved")
    )
    return (
        positions_df.groupBy("folder", "delivery")
        .agg(position_map.alias("new"))
        .withColumn("old", previous_position_map)
        .withColumn("column_name", explode(all_columns))
        .filter(~old_pos.eqNullSafe(new_pos))
        .select(
            "folder",
            "delivery",
            "column_name",
            drift_type.alias("drift"),
            old_pos.alias("old_position"),
            new_pos.alias("new_position"),
        )
    )
