"""Spark session setup and helpers for running concurrent Spark jobs from one driver."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let each run of a streaming query reuse generated code cached by earlier runs.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
MAX_CONCURRENT_JOBS = 8

# Value stack per overridden setting: the session's original value, then one per active context.
_config_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.RLock()


def build_session(
    app_name: str = "lakewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver's JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to spread a skewed key across the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions or key buckets for a new stream.

    Each one writes files in every micro-batch, so local mode caps the count at the number of cores.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_single_machine(spark):
        return min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return shuffle_partitions


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the settings, so changes do not affect other threads."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object], override: bool = True
) -> Iterator[None]:
    """Apply session settings that have no per-query option, and restore the old values on exit.

    If ``override`` is false, settings already set on the session are left unchanged. Contexts in
    different threads may overlap: the original value is restored when the last one exits.
    """
    token = object()
    with _settings_lock:
        for key, value in settings.items():
            stack = _config_overrides.setdefault(
                (spark, key), {None: spark.conf.get(key, None)}
            )
            current_value = [*stack.values()][-1]
            stack[token] = (
                str(value) if override or current_value is None else current_value
            )
    try:
        _apply_latest_overrides(spark, settings)
        yield
    finally:
        with _settings_lock:
            for key in settings:
                del _config_overrides[spark, key][token]
            _apply_latest_overrides(spark, settings)


def _apply_latest_overrides(spark: SparkSession, keys: Iterable[str]) -> None:
    with _settings_lock:
        for key in keys:
            *previous_values, value = _config_overrides[spark, key].values()
            if not previous_values:
                del _config_overrides[spark, key]
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs use cores left idle by large ones.

    Results follow the order of ``items``. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
