"""Configuration-driven data preparation: source -> reshape -> filter -> output.

The configuration is plain data, so it can be stored in a JSON file::

    {
      "source": {"type": "files", "path": "s3a://landing/census"},
      "reshape": {"rename": {"capital.gain": "capital_gain"}},
      "filter": "age >= 0 AND workclass IS NOT NULL",
      "output": {"type": "table", "catalog": "dev", "schema": "silver", "name": "census"},
      "excluded_output": {"type": "file", "directory": "s3a://review", "name": "census"}
    }

The entire configuration is validated before any data is read or written.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame

from lakewright.operators.rows import Reshape, Split, split_rows
from lakewright.sinks.exports import FORMAT_OPTIONS, Export
from lakewright.sources.files import read_files
from lakewright.tables.changes import merge_into
from lakewright.tables.kinds import WritableTable, open_table
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.metric_views import open_metric_view
from lakewright.tables.versioned import VersionedTable
from lakewright.tables.views import StoredView


class ConfigError(ValueError):
    """Raised when a flow's configuration is incomplete or inconsistent."""


class Source(Protocol):
    """A data source for a flow."""

    def read(self, lake: Lakehouse) -> DataFrame:
        """Read the source as a DataFrame."""


class Output(Protocol):
    """A data sink for a flow."""

    def write(self, lake: Lakehouse, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the output's contents after the write."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ConfigError(message)


@dataclass(frozen=True)
class FileSource:
    """A file or directory source, read by :func:`lakewright.sources.files.read_files`."""

    path: str = ""
    file_format: str | None = None
    hints: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require(self.path, "a file source needs a path")

    def read(self, lake: Lakehouse) -> DataFrame:
        options = {"hints": self.hints, **self.options}
        return read_files(lake.spark, self.path, self.file_format, **options).rows()


@dataclass(frozen=True)
class TableSource:
    """A table or view source."""

    name: str = ""

    def __post_init__(self) -> None:
        _require(self.name, "a table source needs a name")

    def read(self, lake: Lakehouse) -> DataFrame:
        return lake.read(self.name)


@dataclass(frozen=True)
class SqlSource:
    """A SQL query that references ``tables`` as ``IDENTIFIER(:name)`` and ``values`` as ``:name``."""

    sql: str = ""
    tables: Mapping[str, str] = field(default_factory=dict)
    values: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require(self.sql.strip(), "a SQL source needs a query")

    def read(self, lake: Lakehouse) -> DataFrame:
        return lake.query(self.sql, self.tables, **self.values)


@dataclass(frozen=True)
class MetricSource:
    """A source that selects dimensions and measures from a published metric view."""

    name: str = ""
    dimensions: Sequence[str] | None = None
    measures: Sequence[str] | None = None

    def __post_init__(self) -> None:
        _require(self.name, "a metric source needs a name")
        has_selection = self.dimensions is not None and self.measures is not None
        _require(
            has_selection, "a metric source needs lists of dimensions and measures"
        )

    def read(self, lake: Lakehouse) -> DataFrame:
        return open_metric_view(lake, self.name).select(self.dimensions, self.measures)


@dataclass(frozen=True)
class _NamedOutput:
    name: str = ""
    schema: str = ""
    catalog: str = ""

    def __post_init__(self) -> None:
        _require(self.name, "the output needs a name")
        _require(
            self.schema or not self.catalog,
            "an output with a catalog needs a schema too",
        )

    @property
    def full_name(self) -> str:
        return ".".join(part for part in (self.catalog, self.schema, self.name) if part)


@dataclass(frozen=True)
class TableOutput(_NamedOutput):
    """A table output, written in ``overwrite``, ``append`` or ``merge`` mode.

    Overwriting also replaces the schema, unless the table is versioned.
    """

    write_mode: str = "overwrite"
    merge_keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        is_valid_mode = self.write_mode in ("overwrite", "append", "merge")
        _require(is_valid_mode, f"unknown write mode {self.write_mode!r}")
        _require(
            self.merge_keys or self.write_mode != "merge", "a merge needs merge_keys"
        )

    def write(self, lake: Lakehouse, df: DataFrame) -> DataFrame:
        table = open_table(lake, self.full_name)
        _require(
            isinstance(table, WritableTable),
            f"only its stream may write to {table.name}",
        )
        if self.write_mode == "merge":
            merge_into(table, df, self.merge_keys)
        elif self.write_mode == "append":
            table.append(df)
        elif isinstance(table, VersionedTable):
            table.replace_rows(df)
        else:
            table.replace(df)
        return table.read()


@dataclass(frozen=True)
class StoredViewOutput(_NamedOutput):
    """A materialized view output, refreshed each time the flow runs."""

    comment: str | None = None
    cluster_by: Sequence[str] = ()

    def write(self, lake: Lakehouse, df: DataFrame) -> DataFrame:
        view = StoredView(
            lake, self.full_name, lambda: df, self.comment, self.cluster_by
        )
        return view.refresh()


@dataclass(frozen=True)
class FileOutput:
    """A CSV or JSON export, written in ``overwrite`` or ``append`` mode."""

    directory: str = ""
    name: str = ""
    file_type: str = "csv"
    write_mode: str = "overwrite"
    max_rows: int | None = None

    def __post_init__(self) -> None:
        _require(
            self.directory and self.name, "a file output needs a directory and a name"
        )
        _require(
            self.file_type in FORMAT_OPTIONS,
            f"unsupported file type {self.file_type!r}",
        )
        is_valid_mode = self.write_mode in ("overwrite", "append")
        _require(is_valid_mode, f"unknown write mode {self.write_mode!r}")

    def write(self, lake: Lakehouse, df: DataFrame) -> DataFrame:
        export = Export(lake.spark, self.directory, self.name, self.file_type)
        (export.append if self.write_mode == "append" else export.write)(
            df, self.max_rows
        )
        return export.read()


SOURCES = {
    "files": FileSource,
    "table": TableSource,
    "sql": SqlSource,
    "metrics": MetricSource,
}
OUTPUTS = {"table": TableOutput, "stored_view": StoredViewOutput, "file": FileOutput}

_FLOW_PROPERTY = "flow"


@dataclass(frozen=True)
class Flow:
    """A validated flow, ready to run.

    If the output is a materialized view, the configuration is saved in its table properties.
    """

    source: Source
    output: Output
    filter: str = ""
    reshape: Reshape = field(default_factory=Reshape)
    excluded_output: Output | None = None
    config: Mapping[str, Any] | None = field(default=None, repr=False)

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Flow:
        """Build a flow from a config mapping. Unknown settings are rejected to catch typos."""
        steps = {
            "source": _parse_step(config.get("source"), SOURCES, "source"),
            "output": _parse_step(config.get("output"), OUTPUTS, "output"),
            "reshape": _build_step(Reshape, config.get("reshape", {})),
        }
        if config.get("excluded_output"):
            steps["excluded_output"] = _parse_step(
                config["excluded_output"], OUTPUTS, "excluded_output"
            )
        return replace(_build_step(cls, {**config, **steps}), config=config)

    def preview(self, lake: Lakehouse, limit: int) -> Split:
        """Return up to ``limit`` rows each of the kept and excluded data, without writing anything.

        A limit of 0 returns only the schema.
        """
        return Split(*(df.limit(limit) for df in self._split(lake)))

    def run(self, lake: Lakehouse) -> Split:
        """Run the flow and return the output's contents and the rows excluded by the filter."""
        included_df, excluded_df = self._split(lake)
        # Write the excluded rows first, since the main output may overwrite the source table.
        if self.excluded_output:
            excluded_df = self.excluded_output.write(lake, excluded_df)
        included_df = self.output.write(lake, included_df)
        if isinstance(self.output, StoredViewOutput):
            config = self.config and {**self.config, "excluded_output": None}
            flow_json = json.dumps([lake.catalog, lake.schema, config])
            lake.set_properties(self.output.full_name, {_FLOW_PROPERTY: flow_json})
        return Split(included_df, excluded_df)

    def _split(self, lake: Lakehouse) -> Split:
        return split_rows(self.reshape.apply(self.source.read(lake)), self.filter)


def refresh_view(lake: Lakehouse, name: str) -> DataFrame:
    """Refresh a materialized view by name, using its saved SQL or flow configuration."""
    flow_json = lake.properties(name).get(_FLOW_PROPERTY)
    catalog, schema, config = json.loads(flow_json) if flow_json else (None, None, None)
    if not config or StoredView.has_sql(lake, name):
        return StoredView.open(lake, name).refresh()
    return Flow.from_config(config).run(lake.use(catalog, schema)).kept


def _parse_step(
    config: Mapping[str, Any] | None, registry: Mapping[str, type], step_name: str
) -> Any:
    _require(config, f"the flow needs a {step_name}")
    settings = dict(config)
    step_type = settings.pop("type", None)
    _require(
        step_type in registry,
        f"the {step_name}'s type must be one of {sorted(registry)}, not {step_type!r}",
    )
    return _build_step(registry[step_type], settings)


def _build_step(step_cls: type, settings: Mapping[str, Any]) -> Any:
    unknown_keys = set(settings) - {step_field.name for step_field in fields(step_cls)}
    _require(
        not unknown_keys,
        f"unknown settings {sorted(unknown_keys)} for {step_cls.__name__}",
    )
    return step_cls(**settings)
