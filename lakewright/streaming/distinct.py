"""Deduplicate a stream, regardless of how late the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from lakewright.sqltext import quote_columns


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Nulls compare equal.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    combines duplicates within each task first, so even a heavily duplicated row costs one shuffled
    row per task. In a stream, ``current_timestamp`` is the batch timestamp recorded in the
    checkpoint, so a row is new if and only if all its occurrences have the same timestamp.

    The query must run in update output mode, which
    :func:`~lakewright.streaming.runner.process_stream` uses.
    """
    return (
        stream.withColumn("_seen_at", current_timestamp())
        .groupBy(*quote_columns(stream.columns))
        .agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
