"""Utilities for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from lakewright import filesystem
from lakewright.llm.arrays import bounded_slices, changes, list_array, stable_argsort
from lakewright.scratch import create_scratch_dir
from lakewright.session import parallelism

# Vectorised code processes this many bytes or list elements at a time to bound memory usage.
SLICE_SIZE = 1 << 20
ARROW_BATCH_BYTES = 4 << 20
BUCKETS_PER_TASK = 8

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package's source to the executors once, so it need not be installed on them.

    Also lowers the Arrow batch size from Spark's default, unless the session already sets it.
    Several copies of a batch are in memory at once, all outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{create_scratch_dir(spark)}/{package_dir.name}-source.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)


def _release_free_memory() -> None:
    """Release unused Arrow memory, so reused workers do not stay at their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays in a UDF that calls it on small slices of whole rows.

    Slices are sized by the first argument, which must be a string, binary or list column.
    """
    prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        _release_free_memory()
        size_fn = (
            pc.list_value_length
            if pa.types.is_nested(columns[0].type)
            else pc.binary_length
        )
        sizes = np.asarray(size_fn(columns[0]).fill_null(0))
        slices = bounded_slices(sizes, SLICE_SIZE) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and run it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables with at most ``max_bytes`` in ``column``. An oversized row is yielded alone."""
    _release_free_memory()
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        slices = bounded_slices(
            np.asarray(pc.binary_length(pending[column]).fill_null(0)), max_bytes
        )
        yield from (pending[rows] for rows in slices[:-1])
        pending = pending[slices[-1]] if slices else None
    if pending is not None:
        yield pending


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack small records into one row of lists per ``bucket``, which is far cheaper to shuffle."""
    order = stable_argsort(bucket)
    starts = np.flatnonzero(changes(bucket[order]))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[starts]].astype(np.int32), **list_columns}
    )


def apply_per_bucket(
    df: DataFrame, num_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``bucket``, spreading buckets evenly across partitions."""
    num_partitions = max(
        min(num_buckets, parallelism(df.sparkSession)), num_buckets // BUCKETS_PER_TASK
    )
    partitioned_df = df.repartitionById(num_partitions, col("bucket"))
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda bucket: func(bucket), schema
    )
