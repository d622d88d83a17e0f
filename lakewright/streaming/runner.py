"""Run streaming queries until all available data has been processed.

Each stream has one checkpoint, named after its target table. Rerunning a job therefore resumes
from where the previous run finished or failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lakewright.scratch import step
from lakewright.session import get_state_partition_count, temporary_settings
from lakewright.tables.lakehouse import Lakehouse

BatchHandler = Callable[[DataFrame, int], None]

# These jobs accept arbitrarily late data, so their state is never evicted. RocksDB keeps it on disk
# rather than on the heap, and uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def append_stream(lake: Lakehouse, name: str, stream: DataFrame) -> DataFrame:
    """Append all new rows in ``stream`` to a table exactly once, and return the table.

    The table is created if it does not exist, and can itself be read as a stream.
    """
    identifier = lake.prepare(name)
    (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", lake.checkpoint(name))
        .trigger(availableNow=True)
        .toTable(identifier)
        .awaitTermination()
    )
    lake.spark.catalog.refreshTable(identifier)
    return lake.read(name)


def process_stream(
    lake: Lakehouse, name: str, stream: DataFrame, handler: BatchHandler
) -> None:
    """Pass all new rows in ``stream`` to ``handler`` as micro-batches with their batch IDs.

    After a failure the last batch is replayed with the same ID and rows, so ``handler`` must be
    idempotent. A batch's scratch data is released when the batch ends.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(step()(handler))
        .option("checkpointLocation", lake.checkpoint(name))
        .trigger(availableNow=True)
    )
    spark = lake.spark
    with temporary_settings(spark, STATE_SETTINGS, override=False):
        with temporary_settings(
            spark, {_SHUFFLE_PARTITIONS_KEY: get_state_partition_count(spark)}
        ):
            query = writer.start()
    query.awaitTermination()
