"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, floor, row_number

from lakewright.functions.draws import KeyedRandom
from lakewright.session import parallelism
from lakewright.sqltext import quote_columns, literal_rows

MAX_BUCKETS = 65536


def exact_sample(
    df: DataFrame, fraction: Fraction, seed: int, row_number_col: str
) -> DataFrame:
    """Sample exactly ``floor(fraction * n)`` of ``n`` distinct rows, numbered consecutively from 1.

    Selects the rows with the lowest seeded hashes, so the sample and its numbering are independent
    of row order and cluster size. To avoid a global sort, each hash bucket's row number offset is
    derived from the bucket counts, and only buckets that contribute to the sample are sorted.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {fraction}")
    spark = df.sparkSession
    num_buckets = min(math.ceil(4 * parallelism(spark) / fraction), MAX_BUCKETS)
    random_value = KeyedRandom(seed, df.columns).uniform("sample")
    bucketed_df = df.withColumns(
        {"_draw": random_value, "_bucket": floor(random_value * num_buckets)}
    )

    bucket_sizes = sorted(bucketed_df.groupBy("_bucket").count().collect())
    sample_size = math.floor(fraction * sum(size for _, size in bucket_sizes))
    bucket_offsets, offset = [], 0
    for bucket, size in bucket_sizes:
        if offset < sample_size:
            bucket_offsets.append((bucket, offset))
        offset += size

    # Safe to broadcast: the offset table has at most MAX_BUCKETS rows, regardless of input size.
    offsets_df = broadcast(
        literal_rows(spark, bucket_offsets, "_bucket bigint, _before bigint")
    )
    bucket_window = Window.partitionBy("_bucket").orderBy(
        "_draw", *quote_columns(df.columns)
    )
    return (
        bucketed_df.filter(
            col("_bucket") <= (bucket_offsets[-1][0] if bucket_offsets else -1)
        )
        .join(offsets_df, "_bucket")
        .withColumn(row_number_col, col("_before") + row_number().over(bucket_window))
        .filter(col(row_number_col) <= sample_size)
        .select(row_number_col, *quote_columns(df.columns))
    )
