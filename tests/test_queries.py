"""Tests that every query with a reference SQL implementation exactly matches the DuckDB result.

Each query runs on the sample data, on empty tables, and on adversarial data with hot-key splitting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from cabpulse.catalog import get_all_queries
from tests.support import SMALL_CHUNK_CONF, assert_same_rows, run_duckdb

QUERIES = get_all_queries()


def get_duckdb_sql(query_name: str) -> str | None:
    return getattr(
        import_module(
            QUERIES[query_name].__module__.replace(".queries", ".duckdb_sql")
        ),
        query_name.upper(),
        None,
    )


@pytest.fixture(scope="module")
def folders(data_root, hostile_data, empty_data):
    return {
        "sample": str(data_root / "sf0.01"),
        "hostile": hostile_data,
        "empty": empty_data,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit all selected test cases to a thread pool, since each is too small to saturate the cores."""
    small_chunk_session = spark.newSession()
    for setting in SMALL_CHUNK_CONF.items():
        small_chunk_session.conf.set(*setting)

    def run_query(name, data):
        return QUERIES[name](
            small_chunk_session if data == "hostile" else spark, folders[data]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_duckdb_sql(name)])
@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
def test_query_matches_duckdb(results, folders, name, data):
    expected = run_duckdb(get_duckdb_sql(name), folders[data])
    assert expected.num_rows > 0 or data == "empty"
    assert_same_rows(results[name, data].result(), expected)
