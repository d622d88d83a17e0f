"""Per-key aggregations that stay parallel under data skew.

A window partitioned by key sends all of a key's rows to one task. These operators salt each key
into buckets, aggregate each bucket, merge the partial aggregates per key, and join the result back.
No task has to process more of a key than one bucket, or one partial aggregate per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from lakewright.operators.ranges import ValueRanges
from lakewright.session import parallelism
from lakewright.sqltext import col, quote_columns

SALT_BUCKETS_PER_TASK = 4

_SALT_COLUMN = "_piece"


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key, based on the session's parallelism."""
    return SALT_BUCKETS_PER_TASK * parallelism(df.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over each key's preceding rows, or null for its first row.

    ``order_col`` must be non-null and unique within a key. ``df`` is scanned several times, so
    materialize it first.
    """
    return _aggregate_preceding_rows(
        df, keys, order_col, value_col, output_col, F.max, greatest, asc
    )


def with_next_value(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the next higher ``order_col`` value within each key, or null for its last row.

    ``order_col`` must be non-null and unique within a key. ``df`` is scanned several times, so
    materialize it first.
    """
    return _aggregate_preceding_rows(
        df, keys, order_col, order_col, output_col, F.min, least, desc
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
    sort_order: Callable[[Column], Column],
) -> DataFrame:
    def build_preceding_window(
        partition_by: Sequence[str], order_by: str
    ) -> WindowSpec:
        window = Window.partitionBy(*quote_columns(partition_by)).orderBy(
            sort_order(col(order_by))
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    (ranges,) = ValueRanges.of(df, [order_col], get_salt_bucket_count(df))
    salted_df = df.withColumn(_SALT_COLUMN, ranges.last_holding(col(order_col)))
    salted_keys = [*keys, _SALT_COLUMN]
    preceding_buckets_df = (
        salted_df.groupBy(*quote_columns(salted_keys))
        .agg(agg_fn(col(value_col)).alias("_carried"))
        .withColumn(
            "_carried",
            agg_fn(col("_carried")).over(build_preceding_window(keys, _SALT_COLUMN)),
        )
        .filter(col("_carried").isNotNull())
    )
    partial_df = salted_df.withColumn(
        output_col,
        agg_fn(col(value_col)).over(build_preceding_window(salted_keys, order_col)),
    )
    return (
        null_safe_join(partial_df, preceding_buckets_df, salted_keys, "left")
        .withColumn(output_col, merge_fn(col(output_col), col("_carried")))
        .drop(_SALT_COLUMN, "_carried")
    )


def with_group_min(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` of each row's group. Rows with a null key are dropped."""
    return _with_group_aggregate(
        df, key, value_col, F.min(col(value_col)), F.min, output_col
    )


def with_group_size(df: DataFrame, key: str, id_col: str, output_col: str) -> DataFrame:
    """Add the row count of each row's group. Rows with a null key are dropped."""
    return _with_group_aggregate(df, key, id_col, count("*"), F.sum, output_col)


def _with_group_aggregate(
    df: DataFrame,
    key: str,
    salt_by: str,
    partial_agg: Column,
    merge_fn: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    salt = pmod(xxhash64(col(salt_by)), lit(get_salt_bucket_count(df)))
    salted_df = df.withColumn(_SALT_COLUMN, salt)
    aggregates_df = (
        salted_df.groupBy(col(key), _SALT_COLUMN)
        .agg(partial_agg.alias(output_col))
        .groupBy(col(key))
        .agg(
            merge_fn(col(output_col)).alias(output_col),
            collect_list(_SALT_COLUMN).alias(_SALT_COLUMN),
        )
        .withColumn(_SALT_COLUMN, explode(_SALT_COLUMN))
    )
    return salted_df.join(aggregates_df, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)
