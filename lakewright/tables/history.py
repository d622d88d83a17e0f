"""A keyed table that tracks the change history of every row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from lakewright.operators.cdc import (
    IS_DELETE,
    ChangeFeed,
    get_states_per_load,
    deduplicate_by_precedence,
)
from lakewright.operators.lookups import join_dimension
from lakewright.operators.rows import split_rows, union_by_name
from lakewright.operators.skew import null_safe_join
from lakewright.scratch import materialize
from lakewright.sqltext import col, quote_columns, quote_all
from lakewright.tables.batches import BATCH_COLUMN, BatchTable
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.version_log import DEFAULT_RETENTION, Version, VersionLog
from lakewright.tables.views import publish_view

FROM_VERSION = "from_version"
TO_VERSION = "to_version"


class KeyedHistory:
    """A versioned table with one row per key, stored as the rows changed by each version.

    Each version stores only its inserts, updates and tombstones. Reading a version returns the
    latest record per key as of that version. A key has at most one stored row per version, so
    per-key windows are bounded by the number of versions, even for hot keys in the source.

    The view ``<name>`` exposes the current snapshot to SQL. Assumes a single writer at a time.
    """

    def __init__(self, lake: Lakehouse, name: str, keys: Sequence[str]) -> None:
        self.name = name
        self.keys = list(keys)
        self.log = VersionLog(lake, name)
        self._batches = BatchTable(lake, f"{name}__changes")

    @property
    def values(self) -> list[str]:
        """The names of the non-key data columns."""
        excluded_columns = {*self.keys, FROM_VERSION, IS_DELETE}
        return [
            name
            for name in self._batches.read().columns
            if name not in excluded_columns
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self._rows(self.log.latest())

    def as_of_version(self, version_no: int) -> DataFrame:
        """Return the snapshot as of a version. Raises for a future or expired version."""
        return self._rows(self.log.numbered(version_no))

    def as_of_time(self, timestamp: datetime) -> DataFrame:
        """Return the snapshot as of ``timestamp``, which is empty before the first version."""
        return self._rows(self.log.at_time(timestamp))

    def row_versions(self) -> DataFrame:
        """Return retained row versions, valid from ``from_version`` to ``to_version`` (exclusive)."""
        return (
            self._changes_up_to(self.log.latest())
            .withColumn(TO_VERSION, lead(FROM_VERSION).over(self._in_version_order()))
            .filter(~F.col(IS_DELETE))
            .select(
                *quote_columns([*self.keys, *self.values]), FROM_VERSION, TO_VERSION
            )
        )

    def change_counts(self) -> DataFrame:
        """Return each version's commit time, operation, row count and changed-row counts.

        After versions expire, all rows in the oldest retained version count as its inserts.
        """
        latest = self.log.latest()
        was_present = ~lag(IS_DELETE, default=True).over(self._in_version_order())
        counts_df = (
            self._changes_up_to(latest)
            .select(
                greatest(FROM_VERSION, lit(latest.base_version)).alias("version_no"),
                (~F.col(IS_DELETE)).alias("is_there"),
                was_present.alias("was_there"),
            )
            .groupBy("version_no")
            .agg(
                expr("count_if(is_there AND NOT was_there) AS inserted_rows"),
                expr("count_if(is_there AND was_there) AS updated_rows"),
                expr("count_if(NOT is_there) AS deleted_rows"),
            )
        )
        # This window runs over one row per version.
        cumulative_window = Window.partitionBy("base_version").orderBy("version_no")
        return (
            self.log.read()
            .join(counts_df, "version_no", "left")
            .fillna(0)
            .withColumn(
                "row_count",
                F.sum(expr("inserted_rows - deleted_rows")).over(cumulative_window),
            )
            .drop("batch_runs", "base_version", "last_load")
        )

    def diff(self, old_version: int, new_version: int | None = None) -> DataFrame:
        """Return the keys that differ between two versions. ``new_version`` defaults to the latest.

        ``change_type`` is inserted, updated or deleted. The ``old`` and ``new`` structs hold the
        values, and are null where the key does not exist. Both are computed in one aggregation.
        """
        old = self.log.numbered(old_version)
        new = (
            self.log.latest() if new_version is None else self.log.numbered(new_version)
        )

        def get_state_at(version: Version) -> Column:
            visible_version = when(
                F.col(FROM_VERSION) <= version.version_no, F.col(FROM_VERSION)
            )
            return max_by(_state(self.values), visible_version)

        change_type = (
            when(isnull("old"), "inserted")
            .when(isnull("new"), "deleted")
            .otherwise("updated")
        )
        return (
            self._changes_up_to(max(old, new))
            .groupBy(*quote_columns(self.keys))
            .agg(get_state_at(old).alias("old"), get_state_at(new).alias("new"))
            .filter("NOT (old <=> new)")
            .select(
                *quote_columns(self.keys),
                change_type.alias("change_type"),
                "old",
                "new",
            )
        )

    def load_changes(
        self, changes_df: DataFrame, feed: ChangeFeed, load_col: str, landed_at_col: str
    ) -> None:
        """Commit one version for each unprocessed load of a change feed.

        ``changes_df`` must be the full feed to date, since earlier changes are needed to detect
        late arrivals. Only keys in the new loads are processed, and one job writes all their
        versions. A version's commit time is the maximum ``landed_at_col`` up to its load. Its
        number is the load ID, offset by the number of versions created by other operations.
        """
        latest = self.log.latest()
        is_new = col(load_col) > latest.last_load
        load_times_df = (
            changes_df.filter(is_new)
            .groupBy(col(load_col))
            .agg(F.max(col(landed_at_col)))
        )
        loads = sorted(load_times_df.collect())
        commit_times = accumulate(
            (max(landed_at, latest.committed_at) for _, landed_at in loads), max
        )
        version_offset = latest.version_no - latest.last_load
        versions = [
            Version(load_id + version_offset, committed_at, "load", last_load=load_id)
            for (load_id, _), committed_at in zip(loads, commit_times)
        ]
        if latest.last_load:
            affected_keys_df = materialize(
                changes_df.filter(is_new).select(*quote_columns(self.keys)).distinct()
            )
            changes_df = join_dimension(
                changes_df, affected_keys_df, self.keys, "left_semi"
            )
        states_df = get_states_per_load(changes_df, feed, load_col).filter(is_new)
        versioned_df = states_df.withColumn(
            FROM_VERSION, (col(load_col) + version_offset).cast("int")
        ).drop(load_col)
        self._commit(versioned_df, versions)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` as a new version. Its keys must be unique."""
        key_counts_df = df.groupBy(*quote_columns(self.keys)).agg(
            count("*").alias("_rows")
        )
        if not key_counts_df.filter("_rows > 1").isEmpty():
            raise ValueError(f"rows for {self.name} must have unique keys {self.keys}")
        self._commit_next(df.withColumn(IS_DELETE, lit(False)), "upsert")

    def delete_where(self, condition: str | Column | None = None) -> None:
        """Delete rows matching ``condition`` (all rows if omitted) as a new version."""
        deletes_df = split_rows(self.read(), condition).kept
        self._commit_next(deletes_df.withColumn(IS_DELETE, lit(True)), "delete")

    def restore(self, version_no: int) -> None:
        """Restore an earlier snapshot as a new version."""
        diff_df = self.diff(self.log.latest().version_no, version_no)
        states_df = diff_df.select(
            *quote_columns(self.keys), "new.*", isnull("new").alias(IS_DELETE)
        )
        self._commit_next(states_df, f"restore {version_no}")

    def expire(
        self, retention: timedelta = DEFAULT_RETENTION, now: datetime | None = None
    ) -> None:
        """Remove row versions that were superseded more than ``retention`` ago.

        The snapshot of the oldest required version is compacted into one batch whose ID is the
        negated version number. Older batches are dropped only after the log points to it.
        """
        oldest = self.log.oldest_needed(retention, now)
        if not oldest:
            return
        base = oldest.version_no
        if base != oldest.base_version:
            self._batches.write(
                -base, self._last_changes(oldest).filter(~F.col(IS_DELETE))
            )
            retained_entries = [
                entry for entry in self.log.entries() if entry >= oldest
            ]
            self.log.keep_only(
                [entry._replace(base_version=base) for entry in retained_entries]
            )
        self._publish()
        self._batches.drop_batches(
            n for n in self._batches.numbers() if n <= base and n != -base
        )

    def _commit_next(self, states_df: DataFrame, operation: str) -> None:
        version = self.log.next_version(operation)
        self._commit(
            states_df.withColumn(FROM_VERSION, lit(version.version_no)), [version]
        )

    def _commit(self, states_df: DataFrame, versions: Sequence[Version]) -> None:
        self._batches.create(states_df.schema)
        if versions:
            self._store(states_df, versions)
        self._publish()

    def _store(self, states_df: DataFrame, versions: Sequence[Version]) -> None:
        """Write only the rows of ``states_df`` that differ from their key's previous state."""
        latest = self.log.latest()
        value_columns = self.values
        history_df = states_df
        if latest.version_no:
            affected_keys_df = states_df.select(*quote_columns(self.keys))
            stored_df = null_safe_join(
                self._changes_up_to(latest), affected_keys_df, self.keys, "left_semi"
            )
            history_df = union_by_name([states_df, stored_df])
        previous_state = lag(_state(value_columns)).over(self._in_version_order())
        changes_df = (
            history_df.withColumn(
                "_is_change", ~_state(value_columns).eqNullSafe(previous_state)
            )
            .filter(F.col("_is_change") & (F.col(FROM_VERSION) > latest.version_no))
            .drop("_is_change")
            .withColumns(
                {name: when(~F.col(IS_DELETE), col(name)) for name in value_columns}
            )
        )
        self._batches.write_from(latest.version_no + 1, changes_df, F.col(FROM_VERSION))
        self.log.add(
            [version._replace(base_version=latest.base_version) for version in versions]
        )

    def _publish(self) -> None:
        row_struct_sql = f"struct({quote_all([*self.keys, *self.values])})"
        query = f"""
            SELECT newest.* FROM (
                SELECT max_by(if({IS_DELETE}, NULL, {row_struct_sql}), {FROM_VERSION}) AS newest
                FROM {self._batches.identifier} WHERE {_version_batch_condition(self.log.latest())}
                GROUP BY {quote_all(self.keys)})
            WHERE newest IS NOT NULL"""
        publish_view(self._batches.lake, self.name, query)

    def _changes_up_to(self, version: Version) -> DataFrame:
        return self._batches.read(expr(_version_batch_condition(version)))

    def _last_changes(self, version: Version) -> DataFrame:
        return deduplicate_by_precedence(
            self._changes_up_to(version), self.keys, F.col(FROM_VERSION)
        )

    def _rows(self, version: Version) -> DataFrame:
        active_df = self._last_changes(version).filter(~F.col(IS_DELETE))
        return active_df.select(*quote_columns([*self.keys, *self.values]))

    def _in_version_order(self) -> WindowSpec:
        return Window.partitionBy(*quote_columns(self.keys)).orderBy(FROM_VERSION)


def _version_batch_condition(version: Version) -> str:
    base = version.base_version
    return f"{BATCH_COLUMN} = {-base} OR {BATCH_COLUMN} BETWEEN {base + 1} AND {version.version_no}"


def _state(value_columns: Sequence[str]) -> Column:
    """Return a row's value columns as a struct, or null for a tombstone."""
    return when(~F.col(IS_DELETE), struct(*quote_columns(value_columns)))
