"""Fixtures for the corpus operators. All text in these tests is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames of up to three partitions (default columns: doc_id, text)."""

    def build_df(
        rows: Iterable[Sequence], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
        return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)

    return build_df
