"""A keyed table for streaming upserts, applied one micro-batch at a time."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lakewright.operators.rows import union_by_name
from lakewright.session import get_state_partition_count
from lakewright.sqltext import col, quote_all
from lakewright.tables.batches import BatchTable, OutOfOrderBatchError, batch_condition
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Transform
from lakewright.tables.views import publish_view

BUCKETS_PROPERTY = "key_buckets"


class _BucketState(NamedTuple):
    """Bucket metadata. Batch n stores bucket ``n % count``; rewrites get higher batch IDs."""

    keys: Sequence[str]
    count: int
    shown: Sequence[str]
    shown_when: str
    current: Sequence[int] = ()
    next_number: int = 0
    last_update: int = -1


class UpsertTable:
    """A table hash-bucketed by key. An upsert reads and rewrites only the affected buckets.

    Buckets are stored as partitions of ``<name>__rows``, and the view ``<name>`` is a plain scan of
    the current partitions. Null keys are treated as equal.
    """

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self.lake = lake
        self.name = name
        self.spark = lake.spark
        self._batches = BatchTable(lake, f"{name}__rows")

    def create(
        self,
        schema: StructType,
        key_columns: Sequence[str],
        shown: Sequence[str] | None = None,
        shown_when: str = "true",
        buckets: int | None = None,
    ) -> None:
        """Create the table if it does not exist.

        Args:
            shown: Columns exposed to readers. Defaults to all columns.
            shown_when: SQL predicate selecting the rows exposed to readers.
            buckets: Bucket count, fixed at creation. Defaults to the session's number of shuffle
                partitions.
        """
        if not self.lake.exists(self.name):
            self._batches.create(schema)
            num_buckets = buckets or get_state_partition_count(self.spark)
            self._commit(
                _BucketState(
                    key_columns, num_buckets, shown or schema.names, shown_when
                )
            )

    def read(self) -> DataFrame:
        """Read the rows and columns exposed by the view."""
        return self.lake.read(self.name)

    def update(self, batch_id: int, changes_df: DataFrame, merge_fn: Transform) -> None:
        """Upsert a batch, skipping a replay of the latest one. Batch IDs must not decrease.

        ``merge_fn`` receives the union of the changes and all stored rows in the affected buckets,
        including hidden rows, and returns the new contents of those buckets. This avoids join skew
        on hot keys.
        """
        buckets = self._buckets()
        if batch_id < buckets.last_update:
            raise OutOfOrderBatchError(self.name, batch_id, buckets.last_update)
        if batch_id == buckets.last_update:
            self._commit(buckets)
            return
        bucket_expr, affected_ids = self._bucket_of_row(buckets), buckets.current
        if affected_ids:
            changed_buckets = {
                row[0] for row in changes_df.select(bucket_expr).distinct().collect()
            }
            affected_ids = [
                stored_id
                for stored_id in affected_ids
                if stored_id % buckets.count in changed_buckets
            ]
        merged_df = merge_fn(
            union_by_name([self._batches.only(affected_ids), changes_df])
        ).withColumn("_bucket", bucket_expr)
        rebalanced_df = merged_df.hint("rebalance", "_bucket").drop("_bucket")
        self._replace(
            buckets._replace(last_update=batch_id), affected_ids, rebalanced_df
        )

    def rewrite(
        self, affected: Transform | None, change: Transform, operation: str
    ) -> None:
        """Apply ``change`` to buckets with rows matched by ``affected``, or all if it is None.

        Both transforms also receive rows that are hidden from readers.
        """
        buckets = self._buckets()
        if affected_ids := self._batches.holding(affected, buckets.current):
            self._replace(
                buckets, affected_ids, change(self._batches.only(affected_ids))
            )
            self.set_properties({"last_rewrite": operation})

    def purge(self) -> None:
        """Drop superseded or partially written buckets left by an interrupted write."""
        buckets = self._buckets()
        self._commit(buckets)
        self._batches.clear(range(buckets.next_number, 2**63))

    def data_files(self) -> DataFrame:
        """Return the current data files and their sizes."""
        return self._batches.data_files(self._buckets().current)

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return self.lake.properties(self._batches.name)

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set table properties."""
        self.lake.set_properties(self._batches.name, properties)

    def _buckets(self) -> _BucketState:
        return _BucketState(**json.loads(self.properties()[BUCKETS_PROPERTY]))

    def _bucket_of_row(self, buckets: _BucketState) -> Column:
        stored_schema = self._batches.read().schema
        key_exprs = [col(key).cast(stored_schema[key].dataType) for key in buckets.keys]
        return pmod(xxhash64(*key_exprs), lit(buckets.count))

    def _replace(
        self, buckets: _BucketState, replaced_ids: Collection[int], df: DataFrame
    ) -> None:
        start_id = buckets.next_number
        written_ids = self._batches.write_from(
            start_id, df, start_id + self._bucket_of_row(buckets)
        )
        current_ids = sorted(set(buckets.current) - set(replaced_ids) | written_ids)
        self._commit(
            buckets._replace(current=current_ids, next_number=start_id + buckets.count)
        )

    def _commit(self, buckets: _BucketState) -> None:
        self.set_properties({BUCKETS_PROPERTY: json.dumps(buckets._asdict())})
        query = f"""SELECT {quote_all(buckets.shown)} FROM {self._batches.identifier}
            WHERE {batch_condition(buckets.current)} AND ({buckets.shown_when})"""
        publish_view(self.lake, self.name, query)
        self._batches.drop_batches(set(self._batches.numbers()) - set(buckets.current))
