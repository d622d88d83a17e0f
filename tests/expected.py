"""Assertions that compare Spark results with DuckDB results or literal expected rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def to_multiset(rows: DataFrame | Iterable[Iterable[object]]) -> Counter:
    """Convert rows to a multiset of tuples, ignoring order but preserving duplicate counts."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(_to_hashable(tuple(row)) for row in rows)


def _to_hashable(value: object) -> object:
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Iterable[object]]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, (
        f"{len(extra)} surplus, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns selected by ``sql`` exactly match DuckDB's types and values."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        projected_df = actual.select(*expected.columns)
        assert projected_df.dtypes == list(zip(expected.columns, types))
        assert_rows(projected_df, expected.fetchall())
