"""Approximate aggregations using fixed-size sketches, for tables too large to profile exactly.

Each task builds its own sketch, so only the sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
)

from lakewright.sqltext import col, quote_columns

# 2**15 registers: at most 32 KB per sketch and a standard error of about 0.6%.
DISTINCT_PRECISION_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters per potentially frequent value. Keeps the count error below 9% of the threshold.
COUNTERS_PER_FREQUENT_VALUE = 40


def build_hll_sketches(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Build a HyperLogLog sketch of each group's distinct values in a ``summary`` column."""
    sketch = hll_sketch_agg(col(value_col), DISTINCT_PRECISION_BITS)
    return df.groupBy(*quote_columns(group_by)).agg(sketch.alias("summary"))


def estimate_distinct_counts(
    sketches_df: DataFrame, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Merge sketches per group and estimate distinct counts, counting shared values once."""
    estimate = hll_sketch_estimate(hll_union_agg("summary"))
    return sketches_df.groupBy(*quote_columns(group_by)).agg(estimate.alias(output_col))


def estimate_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` and the exact ``value_count`` for each group and ``percentile``.

    Each estimate is an actual value from the group. Nulls are ignored.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(col(value_col), quantiles, QUANTILE_ACCURACY)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*quote_columns(group_by))
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("_estimates"),
        )
        .select(
            *quote_columns(group_by),
            "value_count",
            explode("_estimates").alias("percentile", "estimate"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the frequent values in each column and estimate their counts.

    Every value that occurs in at least a ``min_support`` fraction of a column's non-null rows is
    returned, and none below two thirds of ``min_support``. The columns must have a common type and
    are scanned in a single pass.
    """
    cutoff = 0.75 * min_support
    top_k = math.ceil(2 / min_support)
    num_counters = math.ceil(COUNTERS_PER_FREQUENT_VALUE / min_support)
    return (
        df.unpivot([], quote_columns(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k(value, {top_k}, {num_counters})").alias("leaders"),
            count("*").alias("total_rows"),
        )
        .select(
            "column_name",
            inline("leaders").alias("key_value", "row_estimate"),
            "total_rows",
        )
        .filter(F.col("row_estimate") >= cutoff * F.col("total_rows"))
    )
