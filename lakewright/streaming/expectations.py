"""Enforce data quality expectations on streams, dropping and counting the rows that fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.quality import Expectations
from lakewright.sqltext import quote_columns
from lakewright.streaming.distinct import deduplicate_stream
from lakewright.streaming.runner import process_stream
from lakewright.tables.batches import BatchTable
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.streamed import StreamedTable

_COUNT_COLUMNS = ("passed_rows", "failed_rows", "dropped_rows")


class ValidatedTable:
    """An append-only table that accepts only rows that meet its expectations.

    Violations never fail the load. Each batch's counts are written to ``<name>_expectations``,
    grouped by the ``count_per`` columns.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        expectations: Expectations,
        count_per: Sequence[str] = (),
    ) -> None:
        self.lake = lake
        self.name = name
        self.expectations = expectations
        self.count_per = count_per
        self._rows = StreamedTable(lake, name)
        self._counts = BatchTable(lake, f"{name}_expectations")

    def catch_up(self, stream: DataFrame, distinct: bool = False) -> None:
        """Validate and append all unprocessed rows from ``stream``.

        With ``distinct``, duplicates of any earlier row are dropped first and are not counted.
        """
        self._rows.create(stream.schema)
        self._counts.create(self.expectations.tally(stream, self.count_per).schema)
        if distinct:
            process_stream(
                self.lake, self.name, deduplicate_stream(stream), self._apply_cached
            )
        else:
            process_stream(self.lake, self.name, stream, self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.write(batch_id, self.expectations.split(batch_df).kept)
        self._counts.write(batch_id, self.expectations.tally(batch_df, self.count_per))

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache the batch so both writes share one state store pass. Lost blocks are recomputed."""
        try:
            self._apply(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._rows.read()

    def metrics(self) -> DataFrame:
        """Sum passed, failed and dropped rows per group and ``rule_name`` across all batches."""
        totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return (
            self._counts.read()
            .groupBy(*quote_columns(self.count_per), "rule_name")
            .agg(*totals)
        )
