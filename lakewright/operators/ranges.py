"""Equal-frequency (quantile) ranges of a column's values."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from lakewright.sqltext import col

SAMPLED_ROWS_PER_RANGE = 64
MAX_RANGES = 4096


@dataclass(frozen=True)
class ValueRanges:
    """``count`` ascending ranges, indexed from 0, with approximately equal row counts.

    Works for any orderable type, however skewed or sparse the values are. A sufficiently
    frequent value spans several ranges. Nulls fall in range 0.
    """

    cuts: Column
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], num_ranges: int
    ) -> list[ValueRanges]:
        """Estimate the ranges of each column, capping ``num_ranges`` at ``MAX_RANGES``.

        Boundaries come from a bounded sample and only affect how evenly work is distributed. They
        are embedded in the plan as literals, so range assignment is stable across task retries.
        """
        num_ranges = min(num_ranges, MAX_RANGES)
        fraction = min(1.0, SAMPLED_ROWS_PER_RANGE * num_ranges / max(df.count(), 1))
        sample = df.sample(fraction, seed=0).agg(
            *[sort_array(collect_list(col(name))).alias(name) for name in columns]
        )
        boundaries_df = sample.select(
            *[to_json(_evenly_spaced(col(name), num_ranges)) for name in columns]
        )
        return [
            cls(from_json(lit(boundaries_json), field.dataType), num_ranges)
            for boundaries_json, field in zip(boundaries_df.collect()[0], sample.schema)
        ]

    def first_holding(self, value: Column) -> Column:
        """Return the index of the first range that can contain ``value``."""
        return self._cuts_that_are(operator.lt, value)

    def last_holding(self, value: Column) -> Column:
        """Return the index of the last range that can contain ``value``."""
        return self._cuts_that_are(operator.le, value)

    def with_last_holding(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add :meth:`last_holding` as a column, unrolling the search to allow Spark codegen."""
        index = col(output_col)
        df = df.withColumn(output_col, lit(0))
        for stride in self._strides():
            df = df.withColumn(
                output_col, self._advance(operator.le, value, index, lit(stride))
            )
        return df

    def _cuts_that_are(
        self, compare: Callable[[Column, Column], Column], value: Column
    ) -> Column:
        advance = partial(self._advance, compare, value)
        return aggregate(lit(self._strides()), lit(0), advance)

    def _strides(self) -> list[int]:
        return [
            1 << bit for bit in reversed(range(max(self.count - 1, 1).bit_length()))
        ]

    def _advance(
        self, compare: Callable, value: Column, index: Column, stride: Column
    ) -> Column:
        """Perform one step of a binary search over the sorted range boundaries."""
        should_advance = compare(get(self.cuts, index + stride - 1), value)
        return when(should_advance, index + stride).otherwise(index)


def _evenly_spaced(values: Column, num_ranges: int) -> Column:
    boundary_indices = F.slice(sequence(lit(1), lit(num_ranges)), 1, num_ranges - 1)
    return transform(
        boundary_indices,
        lambda n: get(values, (n / num_ranges * size(values)).cast("int")),
    )
