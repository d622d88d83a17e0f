"""A table for streaming appends, with automatic schema evolution."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lakewright.operators.rows import union_by_name
from lakewright.operators.schema import (
    conform_to_schema,
    conform_sql,
    type_sql,
    widen_type,
)
from lakewright.tables.batches import (
    BATCH_COLUMN,
    FILES_PER_BATCH,
    BatchTable,
    OutOfOrderBatchError,
    batch_condition,
    batch_number,
)
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table, Transform
from lakewright.tables.views import publish_view

_REWRITES, _READERS = "rewrites", "stream_readers"


class UnreadRowsError(RuntimeError):
    """Raised when a rewrite affects rows that a downstream stream has not yet consumed."""


class _RewriteState(NamedTuple):
    """Rewrite state for one part. Rewrites use negative batch IDs, which streams never write.

    Attributes:
        lowest: Lowest committed batch ID. Lower IDs belong to an incomplete rewrite.
        retired: Batches superseded by a rewrite and pending deletion.
        sealed: ID of the latest streaming batch that has been rewritten.
    """

    lowest: int = 0
    retired: Sequence[int] = ()
    sealed: int = -1

    @property
    def visible(self) -> str:
        return (
            f"{BATCH_COLUMN} >= {self.lowest} AND NOT {batch_condition(self.retired)}"
        )


class StreamedTable:
    """A table of numbered batches whose schema is the union of all schemas written to it.

    New columns are added in place. Parquet cannot change a column's type, so when a numeric type
    widens or a nested field is added, subsequent batches go to a new table, ``<name>__part_<n>``.
    ``<name>`` is a view that unions the parts, casting older ones to the latest schema. Rows can be
    deleted and files reorganized between runs of the stream.
    """

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self.lake = lake
        self.name = name
        self.spark = lake.spark

    def create(self, schema: StructType) -> None:
        """Create the table with an initial schema if it does not exist."""
        if not self.lake.exists(self.name):
            self._widened(schema)

    def schema(self) -> StructType:
        """Return the current schema, or an empty schema if the table does not exist yet."""
        parts = self.parts()
        return parts[-1].read().schema if parts else StructType()

    def read(self, batch_filter: Column | None = None) -> DataFrame:
        """Read all or matching batches. If the table does not exist, return no rows or columns."""
        if not self.lake.exists(self.name):
            return self.spark.range(0).select()
        df = self.lake.read(self.name)
        return (df if batch_filter is None else df.filter(batch_filter)).drop(
            BATCH_COLUMN
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, evolving the table schema as needed.

        Only the latest batch may be replayed. If it has since been rewritten, the rewrite is kept.
        """
        part = self._widened(df.schema)
        sealed_id = self._rewrites(part).sealed
        if batch_id < sealed_id:
            raise OutOfOrderBatchError(self.name, batch_id, sealed_id)
        if batch_id == sealed_id:
            # A stream can commit its state only once the whole batch has been computed.
            df.write.format("noop").mode("overwrite").save()
        else:
            part.write_next(batch_id, conform_to_schema(df, part.read().schema))

    @contextmanager
    def new_rows(self, reader_name: str) -> Iterator[DataFrame]:
        """Yield a streaming DataFrame that the reader must fully consume within the ``with`` block.

        Rows rewritten after the reader has registered are not delivered to it again.
        """
        part, *later_parts = self.parts()
        if later_parts:
            raise ValueError(
                f"{self.name} has changed a column's type and cannot be streamed"
            )
        reader_offsets = json.loads(self.properties().get(_READERS, "{}"))
        if reader_name not in reader_offsets:
            self.purge()
            reader_offsets[reader_name] = self._rewrites(part).lowest, -1
            self.set_properties({_READERS: json.dumps(reader_offsets)})
        lowest_id = reader_offsets[reader_name][0]
        last_id = max([-1, *part.numbers()])
        yield self.lake.read_stream(part.name).filter(batch_number() >= lowest_id).drop(
            BATCH_COLUMN
        )
        reader_offsets = json.loads(self.properties()[_READERS]) | {
            reader_name: (lowest_id, last_id)
        }
        self.set_properties({_READERS: json.dumps(reader_offsets)})

    def rewrite(
        self, affected: Transform | None, change: Transform, operation: str
    ) -> None:
        """Apply ``change`` to batches with rows matched by ``affected``, or all if it is None."""
        self.purge()
        reader_offsets = json.loads(self.properties().get(_READERS, "{}"))
        for part in self.parts():
            affected_ids = part.holding(affected, part.numbers())
            if not affected_ids:
                continue
            if lagging_readers := [
                name
                for name, (_, last_id) in reader_offsets.items()
                if last_id < max(affected_ids)
            ]:
                raise UnreadRowsError(
                    f"bring {lagging_readers} up to date before rewriting {self.name}"
                )
            lowest_id, _, sealed_id = self._rewrites(part)
            batch_id_expr = expr(
                f"{lowest_id - 1} - spark_partition_id() DIV {FILES_PER_BATCH}"
            )
            written_ids = part.write_many(
                range(-(2**63), lowest_id),
                change(part.only(affected_ids)),
                batch_id_expr,
            )
            new_state = _RewriteState(
                min(written_ids, default=lowest_id),
                sorted(affected_ids),
                max(sealed_id, *affected_ids),
            )
            self.lake.set_properties(
                part.name, {_REWRITES: json.dumps(new_state), "last_rewrite": operation}
            )
        self.purge()

    def purge(self) -> None:
        """Drop batches that a rewrite superseded or left partially written."""
        for part in self.parts():
            state = self._rewrites(part)
            if state.retired:
                self._publish()
                part.drop_batches(state.retired)
                state_json = json.dumps(state._replace(retired=()))
                self.lake.set_properties(part.name, {_REWRITES: state_json})
            part.clear(range(-(2**63), state.lowest))

    def data_files(self) -> DataFrame:
        """Return the stored data files and their sizes."""
        return union_by_name(part.data_files() for part in self.parts())

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return self.lake.properties(self._part(1).name)

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set table properties."""
        self.lake.set_properties(self._part(1).name, properties)

    def parts(self) -> list[BatchTable]:
        """Return the underlying part tables, oldest first."""
        return list(takewhile(BatchTable.exists, map(self._part, count(1))))

    def _part(self, part_number: int) -> BatchTable:
        return BatchTable(self.lake, f"{self.name}__part_{part_number:04d}")

    def _rewrites(self, part: BatchTable) -> _RewriteState:
        return _RewriteState(
            *json.loads(self.lake.properties(part.name).get(_REWRITES, "[]"))
        )

    def _widened(self, schema: StructType) -> BatchTable:
        """Evolve the table to accept ``schema`` and return the part to write to."""
        parts = self.parts()
        current_schema = parts[-1].read().schema if parts else StructType()
        merged_schema = widen_type(current_schema, schema)
        if not parts or type_sql(merged_schema[: len(current_schema)]) != type_sql(
            current_schema
        ):
            parts.append(self._part(len(parts) + 1))
            parts[-1].create(merged_schema)
        elif len(merged_schema) > len(current_schema):
            Table(self.lake, parts[-1].name).add_columns(
                merged_schema[len(current_schema) :]
            )
        if not self.lake.exists(self.name) or type_sql(self.read().schema) != type_sql(
            merged_schema
        ):
            self._publish()
        return parts[-1]

    def _publish(self) -> None:
        parts = self.parts()
        latest_schema = parts[-1].read().schema
        selects = [
            f"SELECT {', '.join([*conform_sql(part.read().schema, latest_schema), BATCH_COLUMN])}"
            f" FROM {part.identifier} WHERE {self._rewrites(part).visible}"
            for part in parts
        ]
        publish_view(self.lake, self.name, " UNION ALL ".join(selects))
