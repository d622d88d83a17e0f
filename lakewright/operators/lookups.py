"""Many-to-one joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from lakewright.operators.schema import type_sql
from lakewright.operators.skew import get_salt_bucket_count
from lakewright.sqltext import quote_columns, quote

SAMPLE_SIZE = 100_000
# Keys below this fraction of rows are not worth salting, so at most 1,000 keys are salted.
MIN_HOT_KEY_FRACTION = 0.001

# Hot keys only affect partitioning, so one sample can be reused across a DataFrame's joins.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict[int, float]]] = (
    WeakKeyDictionary()
)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has at most one row per key. Null keys never match.

    A dimension within the session's broadcast threshold is broadcast. Otherwise, hot keys are
    detected by sampling, their fact rows are salted by input partition ID, and only their
    dimension rows are replicated. Adaptive query execution alone is not enough: it measures
    compressed bytes, and similar rows compress too well to be detected as skewed.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keyed_like: A DataFrame with the same key distribution as ``facts`` that is cheaper to
            sample or was already sampled for an earlier join.
    """
    join_keys = list(join_keys)
    if _can_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)
    # Cast keys to their common type so that equal keys hash identically on both sides.
    key_schema = (
        facts.select(*quote_columns(join_keys))
        .union(dimension.select(*quote_columns(join_keys)))
        .schema
    )
    cast_keys_sql = ", ".join(
        f"CAST({quote(key.name)} AS {type_sql(key.dataType)})" for key in key_schema
    )
    key_hash = f"xxhash64({cast_keys_sql})"
    sample_source = facts if keyed_like is None else keyed_like
    cache = _hot_key_cache.setdefault(sample_source, {})
    if key_hash not in cache:
        cache[key_hash] = _estimate_hot_keys(sample_source.selectExpr(key_hash))
    if not (hot_key_fractions := cache[key_hash]):
        return facts.join(dimension, join_keys, how)

    is_hot = expr(f"{key_hash} IN ({', '.join(map(str, hot_key_fractions))})")
    num_salts = when(
        is_hot,
        math.ceil(max(hot_key_fractions.values()) * get_salt_bucket_count(facts)),
    ).otherwise(1)
    salt_col = "_salt"
    while salt_col in map(str.lower, facts.columns + dimension.columns):
        salt_col += "_"
    salted_facts = facts.withColumn(salt_col, pmod(spark_partition_id(), num_salts))
    replicated_dimension = dimension.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*join_keys, salt_col], how).drop(
        salt_col
    )


def _can_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _estimate_hot_keys(keys_df: DataFrame) -> dict[int, float]:
    """Map each hot key in a single-column DataFrame to its estimated fraction of the rows."""
    row_count = keys_df.count()
    sample_size = min(row_count, SAMPLE_SIZE)
    if not sample_size:
        return {}
    threshold = sample_size * max(
        MIN_HOT_KEY_FRACTION, 1 / get_salt_bucket_count(keys_df)
    )
    counts = (
        keys_df.toDF("value")
        .sample(sample_size / row_count, seed=0)
        .groupBy("value")
        .count()
    )
    return {
        value: n / sample_size
        for value, n in counts.filter(col("count") > threshold).collect()
    }
