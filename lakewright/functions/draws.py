"""Reproducible random values, derived by hashing a seed with each row's key.

``rand(seed)`` depends on how rows are partitioned, so a task retry or a different cluster size can
change its output. Hashing the key gives each row the same value on every run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    element_at,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lakewright.sqltext import quote_columns

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Random generator for rows identified by ``keys``. Different salts give independent values."""

    seed: int
    keys: Sequence[str]

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        key_hash = xxhash64(lit(f"{self.seed}:{salt}"), *quote_columns(self.keys))
        fraction = shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(
            1 << _DOUBLE_BITS
        )
        return fraction * (high - low) + low

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return (floor(self.uniform(salt, 0, high - low + 1)) + low).cast("int")

    def day(self, salt: str, start_date: date, end_date: date) -> Column:
        """Sample a date between ``start_date`` and ``end_date``, inclusive."""
        return date_add(
            lit(start_date), self.integer(salt, 0, (end_date - start_date).days)
        )

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` with equal probability."""
        return element_at(lit(list(values)), self.integer(salt, 1, len(values)))

    def weighted_choice(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(salt, 0, sum(weights.values()))
        thresholds = zip(weights, accumulate(weights.values()))
        cases = [when(sample < threshold, value) for value, threshold in thresholds]
        return coalesce(*cases[:-1], lit(list(weights)[-1]))
