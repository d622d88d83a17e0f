"""Read Parquet datasets as DataFrames, register them as tables, or stage them as landing files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright import filesystem
from lakewright.operators.rows import Split, split_rows
from lakewright.session import run_concurrently
from lakewright.sources.replay import FileReplay
from lakewright.star.model import STAGE_KEYS
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table

# Incremental queries stop once after this delivery and then resume, as a scheduled job would.
FIRST_RUN_LAST_DELIVERY = 3
# Folders in ``landing_lines`` where each file is a single JSON document.
DOCUMENT_FOLDERS = ("bookings",)
TRADING_PERIOD = (date(2024, 1, 1), date(2025, 12, 31))


def dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` into a DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load multiple datasets, listing their files concurrently."""
    return run_concurrently(spark, lambda name: dataset(spark, data_dir, name), names)


def load_staged_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the six source extracts for the star schema, keyed by name."""
    return dict(zip(STAGE_KEYS, load_datasets(spark, data_dir, *STAGE_KEYS)))


def register_dataset_table(
    lake: Lakehouse, data_dir: str, name: str, table_name: str
) -> Table:
    """Register a dataset as an external table without copying its data."""
    location = filesystem.qualify_path(lake.spark, f"{data_dir}/{name}.parquet")
    table = Table(lake, table_name)
    table.create(dataset(lake.spark, data_dir, name).schema, location=location)
    return table


def split_into_runs(feed: DataFrame) -> Split:
    """Split a feed by delivery into the inputs for the first and second incremental runs."""
    return split_rows(feed, col("delivery") <= FIRST_RUN_LAST_DELIVERY)


def stage_feed_files(spark: SparkSession, data_dir: str, name: str) -> FileReplay:
    """Stage a feed as its original CSV files for replay, without delivering them."""
    return FileReplay.of_feed(dataset(spark, data_dir, name))


def stage_raw_files(spark: SparkSession, data_dir: str, folder: str) -> FileReplay:
    """Stage the files in one ``landing_lines`` folder for replay, without delivering them."""
    lines = dataset(spark, data_dir, "landing_lines")
    return FileReplay.of_lines(lines.filter(col("folder") == folder), DOCUMENT_FOLDERS)
