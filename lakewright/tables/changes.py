"""Row-level changes to stored tables: delete and merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from lakewright.operators.lookups import join_dimension
from lakewright.operators.rows import split_rows
from lakewright.operators.schema import conform_to_schema
from lakewright.scratch import materialize, step
from lakewright.sqltext import as_schema, col, quote_columns
from lakewright.tables.kinds import StoredTable, WritableTable
from lakewright.tables.layout import apply_table_layout
from lakewright.tables.table import Table, align_to_schema
from lakewright.tables.versioned import VersionedTable

MERGE_ACTION = "merge_action"

_SOURCE_MARKER = "_new"


def delete_where(table: StoredTable, condition: str | Column | None = None) -> int:
    """Delete rows matching ``condition`` (all rows if omitted) and return the number deleted.

    Rows where the condition evaluates to null are kept. If no row matches, nothing is rewritten.
    """
    deleted_count = split_rows(table.read(), condition).kept.count()
    if deleted_count:
        table.rewrite(
            affected=lambda df: split_rows(df, condition).kept,
            change=lambda df: split_rows(df, condition).excluded,
            operation="delete",
        )
    return deleted_count


class Merge:
    """An upsert of ``source`` into ``target``. Null keys never match.

    A target row matched by exactly one source row takes all its values, including nulls
    (``updated``). Unmatched source rows are ``inserted``. Multiple source rows for the same
    existing key are ambiguous and are not applied.

    The source is reduced to one row per matched key before it is joined to the target, so duplicate
    keys cause no fan-out. If the reduced source is small, it is broadcast to avoid shuffling the
    target.
    """

    def __init__(
        self, target: DataFrame, source: DataFrame, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._target = target
        self._source = materialize(source)
        source_by_key_df = self._source.groupBy(*quote_columns(keys)).agg(
            when(
                count("*") == 1, any_value(struct(*quote_columns(source.columns)))
            ).alias(_SOURCE_MARKER)
        )
        matched_keys_df = (
            target.select(*quote_columns(keys))
            .distinct()
            .join(source_by_key_df, self._keys, "left_semi")
        )
        self._matched = materialize(
            source_by_key_df.join(matched_keys_df, self._keys, "left_semi")
        )
        self._updates = self._matched.filter(isnotnull(_SOURCE_MARKER))

    def ambiguous(self) -> DataFrame:
        """Return the source rows skipped because more than one matches the same target key."""
        ambiguous_keys_df = self._matched.filter(isnull(_SOURCE_MARKER)).drop(
            _SOURCE_MARKER
        )
        ambiguous_df = join_dimension(
            self._source, ambiguous_keys_df, self._keys, "left_semi"
        )
        return ambiguous_df.select(*quote_columns(self._source.columns))

    def affected(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows that will be updated or have an earlier ``merge_action``."""
        matched_df = join_dimension(
            target_df,
            self._updates.drop(_SOURCE_MARKER),
            self._keys,
            "left_semi",
            self._target,
        )
        if MERGE_ACTION in target_df.columns:
            return matched_df.unionByName(target_df.filter(isnotnull(MERGE_ACTION)))
        return matched_df

    def apply(self, target_df: DataFrame) -> DataFrame:
        """Return ``target_df`` with the updates applied and unmatched source rows inserted.

        If ``target_df`` has a ``merge_action`` column, it is set to this merge's action per row.
        """
        is_updated = isnotnull(_SOURCE_MARKER)
        new_values = {
            name: F.col(_SOURCE_MARKER)[name] for name in self._source.columns
        }
        new_values[MERGE_ACTION] = lit("updated")
        old_values = {name: col(name) for name in self._source.columns}
        merged_columns = [
            when(is_updated, new_values[name])
            .otherwise(old_values.get(name))
            .alias(name)
            for name in target_df.columns
        ]
        existing_df = join_dimension(
            target_df, self._updates, self._keys, "left", self._target
        ).select(*merged_columns)
        unmatched_df = join_dimension(
            self._source, self._matched.drop(_SOURCE_MARKER), self._keys, "left_anti"
        )
        inserted_df = unmatched_df.withColumn(MERGE_ACTION, lit("inserted"))
        return existing_df.union(inserted_df.select(*quote_columns(target_df.columns)))


@step()
def merge_into(
    table: WritableTable,
    source: DataFrame,
    keys: Sequence[str],
    record_action: bool = False,
) -> None:
    """Upsert ``source`` into a stored table, creating it if needed. See :class:`Merge`.

    Ambiguous source rows are appended to ``<table>_quarantine`` unless already present, so reruns
    create no duplicates. With ``record_action``, a ``merge_action`` column is added to the table
    along with the new rows. It is null for rows that the latest merge did not update or insert.

    Rewritten rows keep the table's clustering or Z-order. For a multi-batch versioned table with
    neither, they are sorted by key so that later merges affect fewer batches.
    """
    if not keys:
        raise ValueError("a merge needs at least one key column")
    table.create(source.schema)
    target_df = table.read()
    data_schema = target_df.drop(MERGE_ACTION).schema
    if len(source.columns) < len(data_schema):
        raise ValueError(f"the source must supply every column of {table.name}")
    merge = Merge(
        target_df,
        align_to_schema(source, data_schema, table.name, table.properties()),
        keys,
    )
    quarantine = Table(table.lake, f"{table.name}_quarantine")
    ambiguous_df = merge.ambiguous()
    if quarantine.exists():
        quarantined_df = quarantine.read()
        ambiguous_df = align_to_schema(
            ambiguous_df, quarantined_df.schema, quarantine.name
        ).exceptAll(quarantined_df)
    quarantine.append(ambiguous_df)
    needs_action_column = record_action and MERGE_ACTION not in target_df.columns
    added_fields = (
        as_schema(f"{MERGE_ACTION} string").fields if needs_action_column else ()
    )
    evolved_schema = StructType([*target_df.schema, *added_fields])
    is_multi_batch = (
        isinstance(table, VersionedTable) and len(table.log.latest().batches) > 1
    )

    def apply_merge(df: DataFrame) -> DataFrame:
        return apply_table_layout(
            table,
            merge.apply(conform_to_schema(df, evolved_schema)),
            keys if is_multi_batch else (),
        )

    table.rewrite(merge.affected, apply_merge, "merge", added_fields)
