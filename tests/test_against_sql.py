"""Compare every query that has reference SQL with DuckDB on edge-case, empty and sample data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.catalogue import discover_queries
from starloom.crosscheck import crosscheck_sql, statements
from tests.support import assert_matches_sql, sample_dir

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["odd", "empty", "sf0.001"])
def comparisons(request, spark, odd_dir, empty_dir):
    """Yield a comparison future per selected query. Small jobs are latency-bound, so they run concurrently."""
    data_dir = {"odd": odd_dir, "empty": empty_dir}.get(request.param) or sample_dir(
        request.param
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), crosscheck_sql(name), data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        case["name"]: pool.submit(compare, case["name"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in statements()])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in statements()])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert [row[2:] for row in rows] == (
        [(0, 0, 0, 0)] * 3 if name == "approx_key_overlap" else []
    )
