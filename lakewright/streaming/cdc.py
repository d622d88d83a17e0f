"""Apply a CDC stream to SCD Type 1 and Type 2 tables.

Both tables store sequence numbers and tombstones that are hidden from readers. This makes the
result depend only on the set of changes received, not on arrival order or batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakewright.operators.cdc import (
    IS_DELETE,
    ChangeFeed,
    deduplicate_by_precedence,
    with_validity_range,
)
from lakewright.sqltext import col
from lakewright.streaming.runner import process_stream
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.streamed import StreamedTable
from lakewright.tables.upserts import UpsertTable


class _ScdTable(ABC):
    """Base SCD table. Changes missing a key or sequence number go to ``<name>_quarantine``."""

    _validity: Sequence[str] = ()

    def __init__(self, lake: Lakehouse, name: str, feed: ChangeFeed) -> None:
        self.lake = lake
        self.name = name
        self.feed = feed
        self._quarantine = StreamedTable(lake, f"{name}_quarantine")
        self._table = UpsertTable(lake, name)

    def catch_up(self, changes: DataFrame) -> None:
        """Apply all unprocessed changes from the stream, creating the table if needed."""
        validity_columns = {name: col(self.feed.sequence) for name in self._validity}
        self._table.create(
            self.feed.split(changes).kept.withColumns(validity_columns).schema,
            self.feed.keys,
            shown=[*self.feed.keys, *self.feed.values, *self._validity],
            shown_when=f"NOT {IS_DELETE}",
        )
        self._quarantine.create(changes.schema)
        process_stream(self.lake, self.name, changes, self.apply_batch)

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently."""
        valid_df, invalid_df = self.feed.split(changes)
        self._quarantine.write(batch_id, invalid_df)
        self._table.update(batch_id, valid_df, self._settled)

    def read(self) -> DataFrame:
        """Return the dimension without tombstones or internal columns."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the changes quarantined for a missing key or sequence number."""
        return self._quarantine.read()

    @abstractmethod
    def _settled(self, changes: DataFrame) -> DataFrame:
        """Merge the existing rows and new changes for a set of keys into the rows to store."""


class CurrentStateTable(_ScdTable):
    """SCD Type 1: the latest values per key. Stale changes never overwrite or undelete a key."""

    def _settled(self, changes: DataFrame) -> DataFrame:
        return deduplicate_by_precedence(changes, self.feed.keys, self.feed.precedence)


class HistoryTable(_ScdTable):
    """SCD Type 2: full version history with ``valid_from`` and ``valid_to``.

    A delete closes the current version, and a late-arriving change splits the validity range it
    falls in. Ranges are recomputed for the buckets affected by a batch, with a hot key's versions
    distributed across tasks.
    """

    _validity = ("valid_from", "valid_to")

    def _settled(self, changes: DataFrame) -> DataFrame:
        return with_validity_range(changes.drop(*self._validity), self.feed)
