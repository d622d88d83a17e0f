"""Check that each query with reference SQL exactly matches DuckDB's result for that SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from lakewright.queries.index import all_queries
from tests.expected import assert_matches_sql

QUERIES = all_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tiny_data, rough_data):
    """Run the selected comparisons in a thread pool, since queries mostly wait on small jobs."""
    data_dirs = {"plain": tiny_data, "rough": rough_data}

    @inheritable_thread_target(spark)
    def compare(name, data):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]), EXPECTED_SQL[name], data_dirs[data]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (item.callspec.params["name"], item.callspec.params["data"]): pool.submit(
            compare, **item.callspec.params
        )
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("data", ["plain", "rough"])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
