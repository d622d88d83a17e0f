"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lakewright.operators.lookups import join_dimension
from lakewright.scratch import MaterializationScope, materialize, step
from lakewright.session import temporary_settings


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of ``struct_col`` as a column, replacing columns of the same name."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    df: DataFrame,
    results_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results_df`` to ``df`` and add columns derived from the matched result.

    Args:
        results_df: Results with at most one row per join key.
        join_keys: Maps each key column of ``results_df`` to an expression on ``df``. Null-safe.
        build_columns: Builds the new columns from a struct of the matched result, which is null
            for unmatched rows.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_found")
    keyed_df = df.withColumn(
        key_col, struct(*(value.alias(key) for key, value in join_keys.items()))
    )
    condition = reduce(
        and_, (col(key_col)[key].eqNullSafe(col(result_col)[key]) for key in join_keys)
    )
    # A hash join builds on the narrow results and streams the wide rows, which avoids sorting them.
    packed_df = results_df.select(struct("*").alias(result_col)).hint("shuffle_hash")
    return (
        keyed_df.join(packed_df, condition, "left")
        .withColumns(build_columns(col(result_col)))
        .drop(key_col, result_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even with repeated or nested references."""
    return transform(F.array(value), lambda x: body(x))[0]


def positions(array: Column) -> Column:
    """Return the zero-based indexes of an array."""
    return when(size(array) > 0, sequence(lit(0), size(array) - 1)).otherwise(F.array())


@contextmanager
def heavy_step(spark: SparkSession) -> Iterator[MaterializationScope]:
    """Open a ``step`` that also cleans up each job's shuffle files as soon as the job finishes."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(spark, cleanup_conf, override=False), step() as scope:
        yield scope


def sample_training_data(
    df: DataFrame, strata: Sequence[str], bytes_per_stratum: int
) -> DataFrame:
    """Return a reproducible stratified random sample of distinct rows, capped by ``text`` size.

    Whole texts are added until a stratum reaches ``bytes_per_stratum``, so only its last text can
    cross the limit. Rows with null or empty text, or a null stratum, are dropped.
    """
    text_bytes = octet_length("text")
    valid_df = df.filter(text_bytes > 0).dropna(subset=list(strata))
    totals_df = materialize(
        valid_df.groupBy(*strata).agg(
            F.sum(text_bytes).alias("_bytes"), count("*").alias("_rows")
        )
    )
    sample_key = xxhash64(*df.columns) / 2.0**64 + 0.5
    # Downsample to twice the limit first so the window sort below stays small at any scale.
    fraction = greatest(2.0 * bytes_per_stratum / col("_bytes"), 32.0 / col("_rows"))
    sampled_df = (
        join_dimension(valid_df, totals_df, strata, "inner")
        .filter(sample_key < fraction)
        .select(*df.columns)
    )
    running_window = (
        Window.partitionBy(*strata)
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = sampled_df.distinct().withColumn(
        "_before", F.sum(text_bytes).over(running_window) - text_bytes
    )
    return cumulative_df.filter(col("_before") < bytes_per_stratum).drop("_before")
