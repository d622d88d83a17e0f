"""Open a table of any type by name."""

from __future__ import annotations

from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.streamed import StreamedTable
from lakewright.tables.table import Table
from lakewright.tables.upserts import BUCKETS_PROPERTY, UpsertTable
from lakewright.tables.versioned import VersionedTable

# All table types support reads, deletes, erasure, compaction and clustering.
StoredTable = Table | VersionedTable | StreamedTable | UpsertTable
# These also support appends and merges. The others receive new rows only from their stream.
WritableTable = Table | VersionedTable


def open_table(lake: Lakehouse, name: str) -> StoredTable:
    """Open a table by name, detecting its type. Return a plain ``Table`` if it does not exist."""
    if lake.exists(f"{name}__rows"):
        is_upsert_table = BUCKETS_PROPERTY in lake.properties(f"{name}__rows")
        return (
            UpsertTable(lake, name) if is_upsert_table else VersionedTable(lake, name)
        )
    streamed_table = StreamedTable(lake, name)
    return streamed_table if streamed_table.parts() else Table(lake, name)
