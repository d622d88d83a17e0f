"""Audits of primary and foreign keys, which Parquet tables can declare but not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from lakewright.operators.rows import union_by_name
from lakewright.sqltext import col, quote_columns, literal_rows, quote


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null ``child.column`` occurs in ``parent.parent_column``."""

    name: str
    child: str
    column: str
    parent: str
    parent_column: str


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key that contains a null (``null_key``) or is duplicated (``repeated``).

    ``distinct_rows`` is 1 if the key's rows are exact duplicates, and greater if they conflict.
    """
    has_null = expr(" OR ".join(f"{quote(name)} IS NULL" for name in key_cols))
    key_parts = [coalesce(col(name).cast("string"), lit("NULL")) for name in key_cols]
    return (
        df.groupBy(*quote_columns(df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*quote_columns(key_cols))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(has_null | (F.col("row_count") > 1))
        .select(
            concat_ws("|", *key_parts).alias("key_text"),
            when(has_null, "null_key").otherwise("repeated").alias("fault"),
            "row_count",
            "distinct_rows",
        )
    )


def count_orphans(
    tables: Mapping[str, DataFrame], constraints: Sequence[ForeignKey]
) -> DataFrame:
    """Count checked, null and orphaned rows, and distinct orphaned keys, per ``constraint_name``.

    Null values are not orphans. All constraints share one join, and both sides are first reduced
    to one row per value, so hot and duplicate keys do not increase its cost.
    """
    child_dfs = [tables[fk.child].select(col(fk.column)) for fk in constraints]
    parent_dfs = [tables[fk.parent].select(col(fk.parent_column)) for fk in constraints]
    all_integral = all(
        isinstance(df.schema[0].dataType, IntegralType) for df in child_dfs + parent_dfs
    )

    def union_with_index(dfs: Sequence[DataFrame]) -> DataFrame:
        value = F.col("value").cast("bigint" if all_integral else "string")
        return union_by_name(
            df.toDF("value").select(lit(index).alias("number"), value)
            for index, df in enumerate(dfs)
        )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, F.col("count"))))

    child_counts = union_with_index(child_dfs).groupBy("number", "value").count()
    parent_keys = union_with_index(parent_dfs).distinct().withColumn("known", lit(True))
    # Ensure every constraint has an output row, even when its child table is empty.
    constraint_ids = literal_rows(
        child_counts.sparkSession, zip(range(len(constraints))), "number int"
    )
    constraint_name = get(lit([fk.name for fk in constraints]), "number")
    is_orphan = F.col("value").isNotNull() & F.col("known").isNull()
    return (
        union_by_name(
            [
                child_counts.join(parent_keys, ["number", "value"], "left"),
                constraint_ids,
            ]
        )
        .groupBy(constraint_name.alias("constraint_name"))
        .agg(
            count_rows_where(F.col("value").isNotNull()).alias("checked_rows"),
            count_rows_where(F.col("value").isNull()).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
