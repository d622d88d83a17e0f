"""Row and column transformations: splits, unions and config-driven reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from lakewright.sqltext import col, quote_columns, as_column, quote


class Split(NamedTuple):
    """The two outputs of a filter. Together they hold every input row exactly once."""

    kept: DataFrame
    excluded: DataFrame


def split_rows(df: DataFrame, condition: str | Column | None) -> Split:
    """Keep the rows where ``condition`` is true; exclude those where it is false or null.

    An empty condition keeps all rows. The ``kept`` output filters on the unmodified condition
    to allow predicate pushdown.
    """
    if condition is None or (isinstance(condition, str) and not condition.strip()):
        return Split(df, df.filter("false"))
    predicate = as_column(condition)
    return Split(df.filter(predicate), df.filter(~predicate.eqNullSafe(True)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class Reshape:
    """Transformations that can be defined in a configuration file, applied in field order."""

    rename: Mapping[str, str] = field(default_factory=dict)
    cast: Mapping[str, str] = field(default_factory=dict)
    derive: Mapping[str, str | Column] = field(default_factory=dict)
    drop: Sequence[str] = ()
    select: Sequence[str] = ()
    drop_incomplete: bool = False
    distinct: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the transformations to ``df``. Column names are taken literally, including dots."""
        df = df.withColumnsRenamed(dict(self.rename))
        for name, data_type in self.cast.items():
            df = df.withColumn(name, col(name).cast(data_type))
        for name, expression in self.derive.items():
            df = df.withColumn(name, as_column(expression))
        if self.drop:
            df = df.drop(*self.drop)
        if self.select:
            df = df.select(*quote_columns(self.select))
        if self.drop_incomplete:
            df = df.dropna(subset=[quote(name) for name in df.columns])
        return df.distinct() if self.distinct else df
