"""Stream-stream join that supports arbitrarily late data on either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lakewright.operators.lookups import join_dimension
from lakewright.operators.rows import union_by_name
from lakewright.scratch import materialize
from lakewright.session import get_state_partition_count
from lakewright.sqltext import col, quote_columns
from lakewright.streaming.distinct import deduplicate_stream
from lakewright.streaming.runner import process_stream
from lakewright.tables.batches import BatchTable, OutOfOrderBatchError, batch_number
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.streamed import StreamedTable

_IS_LEFT = "is_left_side"
_BUCKETS = "buckets"


class StreamJoin:
    """An append-only table holding the inner join of two deduplicated streams.

    Spark's built-in stream join pins each key to one state partition, so a hot key is processed by
    a single task, and it cannot follow an aggregation. This class instead stores the join state in
    the table ``<name>__seen``, partitioned by batch and key bucket. Each micro-batch runs two batch
    joins over the affected buckets: new left rows with all right rows, and old left rows with new
    right rows. Small batches are broadcast, and hot keys are salted in large ones. Each matching
    pair is appended once, by the batch in which the later of its two rows arrives.

    Args:
        key: The join key, which must be the only column the streams share. It should be unique
            on the right side after deduplication.
        condition: An additional join predicate.
        output: The columns to store.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        key: str,
        condition: Column,
        output: Sequence[str],
    ) -> None:
        self.lake = lake
        self.name = name
        self.key = key
        self.condition = condition
        self.output = output
        self._seen = BatchTable(lake, f"{name}__seen")
        self._matches = StreamedTable(lake, name)

    def catch_up(self, left: DataFrame, right: DataFrame) -> None:
        """Join all new rows from either stream, creating the table if it does not exist."""
        if set(left.columns) & set(right.columns) != {self.key}:
            raise ValueError(
                f"the streams must share the column {self.key} and no other"
            )
        is_left = F.col(_IS_LEFT)

        def join_batches(left_filter: Column, right_filter: Column) -> DataFrame:
            left_df = (
                self._seen.read(left_filter)
                .filter(is_left)
                .select(*quote_columns(left.columns))
            )
            right_df = (
                self._seen.read(right_filter)
                .filter(~is_left)
                .select(*quote_columns(right.columns))
            )
            joined_df = join_dimension(left_df, right_df, [self.key], "inner")
            return joined_df.filter(self.condition).select(*quote_columns(self.output))

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_new, is_old = self._remember(batch_id, batch_df)
            self._matches.write(
                batch_id,
                union_by_name(
                    [
                        join_batches(is_new, is_new | is_old),
                        join_batches(is_old, is_new),
                    ]
                ),
            )

        tagged_streams = [
            left.withColumn(_IS_LEFT, lit(True)),
            right.withColumn(_IS_LEFT, lit(False)),
        ]
        combined_stream = union_by_name(tagged_streams).filter(
            col(self.key).isNotNull()
        )
        self._seen.create(combined_stream.schema)
        if _BUCKETS not in self.lake.properties(self._seen.name):
            self.lake.set_properties(
                self._seen.name, {_BUCKETS: get_state_partition_count(self.lake.spark)}
            )
        self._matches.create(join_batches(lit(False), lit(False)).schema)
        process_stream(
            self.lake, self.name, deduplicate_stream(combined_stream), apply_batch
        )

    def read(self) -> DataFrame:
        """Return the rows joined so far."""
        return self._matches.read()

    def _remember(self, batch_id: int, batch_df: DataFrame) -> tuple[Column, Column]:
        """Store a batch and return filters for its rows and for earlier rows in its buckets."""
        num_buckets = int(self.lake.properties(self._seen.name)[_BUCKETS])
        if batch_id < (
            last_batch_id := max(self._seen.numbers(), default=0) // num_buckets
        ):
            raise OutOfOrderBatchError(self.name, batch_id, last_batch_id)
        first_id = batch_id * num_buckets
        bucket = pmod(xxhash64(col(self.key)), lit(num_buckets))
        batch_df = materialize(batch_df, self.lake.spark).withColumn("_bucket", bucket)
        rebalanced_df = batch_df.hint("rebalance", "_bucket").drop("_bucket")
        affected_buckets = [
            n - first_id
            for n in self._seen.write_from(first_id, rebalanced_df, first_id + bucket)
        ]
        batch_col = batch_number()
        return batch_col >= first_id, (batch_col < first_id) & (
            batch_col % num_buckets
        ).isin(affected_buckets)
