"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakewright import Lakehouse, build_session
from lakewright.sqltext import literal_rows
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "lakewright-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.sandbox(spark)


@pytest.fixture
def frame(spark: SparkSession) -> Callable:
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def land(tmp_path: Path) -> Callable[..., str]:
    """Return a helper that writes lines to a temporary landing file and returns its directory."""

    def write_file(name: str, *lines: str) -> str:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return str(path.parent)

    return write_file


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_data(tiny_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(tiny_data, tmp_path_factory.mktemp("rough"))
