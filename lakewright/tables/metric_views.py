"""Metric views stored in the catalog so that all jobs and flows share the same definitions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from lakewright.operators.metrics import Lookup, MetricView
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.views import publish_view

_METRIC_VIEW_PROPERTY = "metric_view"


@dataclass(frozen=True)
class MetricDefinition:
    """A metric view defined by table names. ``lookups`` maps each alias to a table and join key."""

    facts: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]
    lookups: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def over(self, read_table: Callable[[str], DataFrame]) -> MetricView:
        """Build the metric view, using ``read_table`` to load each table by name."""
        lookups = {
            alias: Lookup(read_table(table), key)
            for alias, (table, key) in self.lookups.items()
        }
        return MetricView(
            read_table(self.facts), self.dimensions, self.measures, lookups
        )


def publish_metric_view(
    lake: Lakehouse, name: str, definition: MetricDefinition
) -> None:
    """Validate a definition against its tables and store it on a view of the fact table."""
    definition.over(lake.read).select(
        list(definition.dimensions), list(definition.measures)
    )
    metadata = {
        "catalog": lake.catalog,
        "schema": lake.schema,
        "definition": asdict(definition),
    }
    query = f"SELECT * FROM {lake.resolve(definition.facts)}"
    publish_view(lake, name, query, **{_METRIC_VIEW_PROPERTY: json.dumps(metadata)})


def open_metric_view(lake: Lakehouse, name: str) -> MetricView:
    """Load a published metric view over the current data in its source tables."""
    properties = lake.properties(name)
    if _METRIC_VIEW_PROPERTY not in properties:
        raise ValueError(f"{name} is not a metric view")
    metadata = json.loads(properties[_METRIC_VIEW_PROPERTY])
    source_lake = lake.use(metadata["catalog"], metadata["schema"])
    return MetricDefinition(**metadata["definition"]).over(source_lake.read)
