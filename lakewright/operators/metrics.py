"""Metric views: dimensions and measures that are defined once and selected by name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lakewright.operators.lookups import join_dimension
from lakewright.operators.rows import union_by_name
from lakewright.scratch import materialize
from lakewright.sqltext import quote_columns, quote


@dataclass(frozen=True)
class Lookup:
    """A dimension table that is unique on ``key``, its join key to the fact table."""

    rows: DataFrame
    key: str


@dataclass(frozen=True)
class MetricView:
    """A fact table, its lookups, and named SQL expressions over them.

    Expressions reference a lookup's columns by its alias, as in ``product.category``. Measures are
    aggregates recomputed for each query, so distinct counts and ratios are correct at every grain.
    Fact rows with a null or unmatched key are retained, with nulls for the lookup's columns.
    """

    facts: DataFrame
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]
    lookups: Mapping[str, Lookup] = field(default_factory=dict)

    def select(self, dimensions: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Aggregate the measures, grouped by the given dimensions.

        With only measures, return one row. With only dimensions, return their distinct values.
        With two empty lists, return the ungrouped facts with all their dimensions.
        """
        if dimensions is None or measures is None:
            raise ValueError(
                "give both a list of dimensions and a list of measures, even if empty"
            )
        if not dimensions and not measures:
            all_dimensions = _select_definitions(
                self.dimensions, list(self.dimensions), "dimension"
            )
            passthrough_names = [
                name for name in self.facts.columns if name not in all_dimensions
            ]
            fact_cols = [self.facts[quote(name)] for name in passthrough_names]
            return self._joined(all_dimensions.values()).select(
                *fact_cols, *_to_aliased_columns(all_dimensions)
            )
        dimension_exprs = _select_definitions(self.dimensions, dimensions, "dimension")
        measure_exprs = _select_definitions(self.measures, measures, "measure")
        df = self._joined([*dimension_exprs.values(), *measure_exprs.values()])
        if not measure_exprs:
            return df.select(*_to_aliased_columns(dimension_exprs)).distinct()
        return df.groupBy(*_to_aliased_columns(dimension_exprs)).agg(
            *_to_aliased_columns(measure_exprs)
        )

    def select_grains(
        self, grains: Mapping[str, Sequence[str]], measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate the measures at several named grains in one pass over the facts.

        Each row is labelled with its ``grain``; dimensions outside that grain are null.
        """
        dimension_names = list(
            dict.fromkeys(name for grain in grains.values() for name in grain)
        )
        group_exprs = {
            f"_by_{name}": sql
            for name, sql in _select_definitions(
                self.dimensions, dimension_names, "dimension"
            ).items()
        }
        measure_exprs = _select_definitions(self.measures, measures, "measure")
        df = self._joined([*group_exprs.values(), *measure_exprs.values()]).select(
            "*", *_to_aliased_columns(group_exprs)
        )
        grouping_sets = dict.fromkeys(
            tuple(quote_columns(f"_by_{name}" for name in sorted(grain)))
            for grain in grains.values()
        )
        grouped = materialize(
            df.groupingSets(list(grouping_sets), *quote_columns(group_exprs))
            .agg(
                F.grouping_id().alias("_left_out"), *_to_aliased_columns(measure_exprs)
            )
            .toDF(*dimension_names, "_left_out", *measure_exprs)
        )
        has_facts = not grouped.isEmpty()

        def select_grain(grain: Sequence[str]) -> DataFrame:
            if not has_facts:
                # Grouping sets return no rows on empty input, but a grand total still needs one.
                return self.select(grain, measures)
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(dimension_names[::-1])
                if name not in grain
            )
            return grouped.filter(col("_left_out") == grouping_id).drop("_left_out")

        return union_by_name(
            select_grain(grain).select(lit(name).alias("grain"), "*")
            for name, grain in grains.items()
        )

    def _joined(self, expressions: Iterable[str]) -> DataFrame:
        """Join the facts to only the lookups that the expressions reference."""
        combined_sql = " ".join(expressions)
        df = self.facts
        for alias, lookup in self.lookups.items():
            if re.search(rf"\b{re.escape(alias)}`?\.", combined_sql, re.IGNORECASE):
                df = join_dimension(
                    df, lookup.rows.alias(alias), [lookup.key], keyed_like=self.facts
                )
        return df


def _select_definitions(
    definitions: Mapping[str, str], names: Sequence[str], kind: str
) -> dict[str, str]:
    unknown = [name for name in names if name not in definitions]
    if unknown:
        raise ValueError(f"unknown {kind} {unknown}; choose from {sorted(definitions)}")
    return {name: definitions[name] for name in names}


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in expressions.items()]
