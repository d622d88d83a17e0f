"""Scratch space on shared storage that is accessible to all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakewright.filesystem import TemporaryFolder
from lakewright.session import is_single_machine


def create_scratch_dir(spark: SparkSession) -> str:
    """A fresh folder under ``spark.checkpoint.dir`` that lives as long as the application.

    Only a single-machine session may leave the setting out; it then works in the system's
    temporary folder.
    """
    return _create_temporary_folder(spark).path


def _create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(spark, base_dir)


class MaterializationScope:
    """Tracks and cleans up the DataFrames that ``materialize`` creates during one job step."""

    def __init__(self, parent: MaterializationScope | None) -> None:
        self._outer = parent
        self._copies: dict[DataFrame, TemporaryFolder] = {}

    def own(self, df: DataFrame, temp_dir: TemporaryFolder) -> None:
        """Register ``temp_dir``, which backs ``df``, for deletion when the scope exits."""
        self._copies[df] = temp_dir

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain ``df`` beyond this scope, transferring ownership to the parent scope, if any."""
        temp_dir = self._copies.pop(df)
        if self._outer:
            self._outer.own(df, temp_dir)
        return df

    def free(self, df: DataFrame) -> None:
        """Delete the files of a materialized DataFrame that is no longer needed."""
        self._copies.pop(df).remove()

    def end(self) -> None:
        """Delete all materialized DataFrames still owned by this scope."""
        for df in list(self._copies):
            self.free(df)


_current_scope: ContextVar[MaterializationScope | None] = ContextVar(
    "current_step", default=None
)


@contextmanager
def step() -> Iterator[MaterializationScope]:
    """Open a scope that deletes its materialized DataFrames on exit. Also works as a decorator."""
    scope = MaterializationScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        scope.end()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to Parquet and return a DataFrame backed by those files.

    Unlike a cache, the result survives executor loss and later changes to its inputs. It also has
    exact size statistics, so Spark broadcasts it in a join only when it really is small, and can
    otherwise split skewed keys on the other side. The files last until the enclosing ``step``
    exits, or until the application exits if there is none.

    A streaming micro-batch belongs to a session with adaptive query execution disabled. Pass the
    main session as ``spark`` to continue processing in that session.
    """
    spark = spark or df.sparkSession
    temp_dir = _create_temporary_folder(spark)
    try:
        df.write.parquet(f"{temp_dir.path}/rows")
    except BaseException:
        temp_dir.remove()
        raise
    materialized_df = spark.read.schema(df.schema).parquet(f"{temp_dir.path}/rows")
    if scope := _current_scope.get():
        scope.own(materialized_df, temp_dir)
    return materialized_df
