"""A log of a table's readable versions, stored in a small metadata table."""

from __future__ import annotations

from collections.abc import Sequence, Set
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakewright.sqltext import literal_rows
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table

DEFAULT_RETENTION = timedelta(hours=168)

_VERSION_LOG_SCHEMA = (
    "version_no int, committed_at timestamp_ntz, operation string,"
    " batch_runs array<array<bigint>>, base_version int, last_load int"
)


class VersionError(LookupError):
    """Raised when the requested version does not exist yet or has expired."""


class Version(NamedTuple):
    """A committed table version.

    Attributes:
        batch_runs: For a versioned table, the first and last ID of each contiguous batch range.
        base_version: For a keyed history, the version that all older versions were compacted into.
        last_load: For a keyed history, the last load ingested from its change feed.
    """

    version_no: int
    committed_at: datetime
    operation: str
    batch_runs: Sequence[Sequence[int]] = ()
    base_version: int = 0
    last_load: int = 0

    @property
    def batches(self) -> set[int]:
        """The IDs of the batches in this version."""
        return {
            batch_id
            for start, end in self.batch_runs
            for batch_id in range(start, end + 1)
        }

    def made_of(self, batch_ids: Set[int]) -> Version:
        """Return a copy of this version containing exactly the given batches."""
        run_starts = sorted(
            batch_id for batch_id in batch_ids if batch_id - 1 not in batch_ids
        )
        run_ends = sorted(
            batch_id for batch_id in batch_ids if batch_id + 1 not in batch_ids
        )
        return self._replace(batch_runs=list(zip(run_starts, run_ends)))


EMPTY_VERSION = Version(0, datetime.min, "create")


def to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to naive UTC. Naive inputs are assumed to be UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def get_log_table_name(table_name: str) -> str:
    """Return the name of a table's version log."""
    return f"{table_name}_versions"


class VersionLog:
    """A commit log stored in ``<name>_versions``, with one row per readable version.

    A version's data is written first and is committed only once its log entry exists. Version 0 is
    the initial empty table.
    """

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self._table = Table(lake, get_log_table_name(name))
        self._table.create(_VERSION_LOG_SCHEMA, f"Readable versions of {name}")
        self._files: list[str] = []
        self._entries: list[Version] = []

    def read(self) -> DataFrame:
        """Read the log entries as a DataFrame."""
        return self._table.read()

    def entries(self) -> list[Version]:
        """Return the log entries, oldest first. They are cached until the log's files change."""
        if sorted(self.read().inputFiles()) != self._files:
            self._remember([Version(*row) for row in self.read().collect()])
        return self._entries

    def latest(self) -> Version:
        """Return the current version."""
        return max(self.entries(), default=EMPTY_VERSION)

    def next_version(self, operation: str) -> Version:
        """Build the next log entry. Timestamps never decrease, even if the clock is set back."""
        latest = self.latest()
        committed_at = max(to_naive_utc(), latest.committed_at)
        return Version(
            latest.version_no + 1, committed_at, operation, last_load=latest.last_load
        )

    def numbered(self, version_no: int) -> Version:
        """Return the version as of ``version_no``. Skipped numbers resolve to the prior version."""
        if not 0 <= version_no <= self.latest().version_no:
            raise VersionError(
                f"there is no version {version_no} in {self._table.name}"
            )
        candidates = [
            entry for entry in self.entries() if entry.version_no <= version_no
        ]
        return self._last_of(candidates, f"version {version_no}")

    def at_time(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before ``timestamp``."""
        candidates = [
            entry
            for entry in self.entries()
            if entry.committed_at <= to_naive_utc(timestamp)
        ]
        return self._last_of(candidates, f"the version of {timestamp}")

    def oldest_needed(
        self, retention: timedelta, now: datetime | None
    ) -> Version | None:
        """Return the version that was current at the start of the retention period, if any."""
        if retention < timedelta(0):
            raise ValueError("the retention period cannot be negative")
        now = to_naive_utc(now)
        return max(
            (e for e in self.entries() if now - e.committed_at >= retention),
            default=None,
        )

    def add(self, versions: Sequence[Version]) -> None:
        """Commit new versions."""
        entries = [*self.entries(), *versions]
        self._table.append(
            literal_rows(self._table.spark, versions, _VERSION_LOG_SCHEMA)
        )
        self._remember(entries)

    def keep_only(self, versions: Sequence[Version]) -> None:
        """Overwrite the log with ``versions``, making all older versions unreadable."""
        self._table.set_properties({"has_expired_versions": "true"})
        self._table.replace_rows(
            literal_rows(self._table.spark, versions, _VERSION_LOG_SCHEMA), "expire"
        )
        self._remember(versions)

    def _remember(self, entries: Sequence[Version]) -> None:
        self._files, self._entries = sorted(self.read().inputFiles()), sorted(entries)

    def _last_of(self, versions: Sequence[Version], version_label: str) -> Version:
        if not versions and "has_expired_versions" in self._table.properties():
            raise VersionError(f"{version_label} has expired from {self._table.name}")
        return max(versions, default=EMPTY_VERSION)
