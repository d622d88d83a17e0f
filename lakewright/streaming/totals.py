"""Running totals stored in a table and updated incrementally from a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.scratch import materialize
from lakewright.sqltext import col, quote_columns
from lakewright.streaming.runner import process_stream
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.upserts import UpsertTable


class RunningTotals:
    """Running counts and sums per key. Late rows always update their key's totals.

    Args:
        keys: The grouping columns of ``summarize``. Null is treated as a regular key value.
        summarize: Aggregates a batch to one row per key. Its non-key columns must be additive.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        keys: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.lake = lake
        self.name = name
        self.keys = keys
        self.summarize = summarize
        self._table = UpsertTable(lake, name)

    def catch_up(self, stream: DataFrame) -> None:
        """Add all new rows in ``stream`` to the totals, creating the table if it does not exist."""
        self._table.create(self.summarize(stream).schema, self.keys)
        process_stream(self.lake, self.name, stream, self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals for the keys in one batch. This operation is idempotent."""
        # Consume the batch even on a replay; otherwise the stream cannot commit its state.
        increments_df = materialize(self.summarize(batch_df), self.lake.spark)
        self._table.update(batch_id, increments_df, self._added_up)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _added_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(col(name)).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*quote_columns(self.keys)).agg(*sum_exprs)
