"""Discover the predefined queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakewright import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_query_params = list(signature.parameters) == ["spark", "data_dir"]
            if (
                has_query_params
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
