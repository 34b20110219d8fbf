"""Test that approximate queries stay within their error bounds and that samples are complete and deterministic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starloom.crosscheck import build_standalone_sql
from starloom.estimates import queries
from tests.support import connect_duckdb, sample_dir


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def _query_exact_results(data_dir, sql):
    return connect_duckdb(data_dir).sql(build_standalone_sql(sql)).fetchall()


def test_approx_distinct_buyers_and_orders_are_within_tolerance(spark, data_dir):
    exact = _query_exact_results(
        data_dir,
        """SELECT period, count(*), count(DISTINCT sls_cust_id), count(DISTINCT sls_ord_num)
           FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
                 FROM extract_lines WHERE order_date IS NOT NULL)
           GROUP BY 1""",
    )
    assert sorted(queries.approx_distinct_buyers(spark, data_dir).collect()) == [
        (
            period,
            line_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, line_count, *distinct_counts in sorted(exact)
    ]


def test_approx_order_value_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT year(placed), list(worth ORDER BY worth)
        FROM (SELECT min(order_date) AS placed, coalesce(sum(amount), 0) AS worth
              FROM extract_lines WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
        WHERE placed IS NOT NULL GROUP BY 1"""
    exact = dict(_query_exact_results(data_dir, sql))
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (year, p) for year in sorted(exact) for p in (25, 50, 75, 90, 99)
    ]
    for year, percentile, count, value in rows:
        assert count == len(exact[year]) and value in exact[year]
        assert bisect_left(exact[year], value) <= (percentile / 100 + 0.005) * count + 1
        assert (
            bisect_right(exact[year], value) >= (percentile / 100 - 0.005) * count - 1
        )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    lines = _query_exact_results(
        data_dir, "SELECT sls_cust_id::VARCHAR, sls_prd_key FROM crm_sales_details"
    )
    counts = Counter(
        key
        for line in lines
        for key in zip(("customer", "product"), line)
        if key[1] is not None
    )
    expected = [
        (*key, count, len(lines))
        for key, count in counts.items()
        if 100 * count >= len(lines)
    ]
    assert sorted(queries.approx_heavy_keys(spark, data_dir).collect()) == sorted(
        expected
    )


def test_approx_key_overlap_is_within_tolerance(spark, data_dir):
    sql_by_source = {
        "crm": "SELECT cst_key FROM crm_cust_info",
        "demographics": "SELECT cid FROM silver_demographics",
        "locations": "SELECT cid FROM silver_locations",
    }
    keys = {
        name: set(_query_exact_results(data_dir, sql)) - {(None,)}
        for name, sql in sql_by_source.items()
    }
    rows = queries.approx_key_overlap(spark, data_dir).collect()
    assert len(rows) == 3
    for row in rows:
        a, b = keys[row.source_a], keys[row.source_b]
        assert row[2:5] == pytest.approx((len(a), len(b), len(a | b)), rel=0.03, abs=2)
        assert row.keys_both == pytest.approx(len(a & b), abs=0.05 * len(a | b) + 2)
        assert 0 <= row.keys_both <= min(row.keys_a, row.keys_b)


def test_samples_ten_percent_of_customers_uniformly_with_all_their_rows(
    spark, data_dir
):
    record_counts = dict(
        _query_exact_results(
            data_dir,
            "SELECT cst_id, count(*) FROM crm_cust_info WHERE cst_id NOT NULL GROUP BY 1",
        )
    )
    line_counts = dict(
        _query_exact_results(
            data_dir, "SELECT sls_cust_id, count(*) FROM crm_sales_details GROUP BY 1"
        )
    )
    sampled = {
        row[0]: row[1:]
        for row in queries.sample_customer_sales(spark, data_dir).collect()
    }
    assert sampled == {
        customer: (record_counts[customer], line_counts.get(customer, 0))
        for customer in sampled
    }
    ids = sorted(record_counts)
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert len(sampled.keys() & subset) == pytest.approx(
            len(subset) / 10, abs=1.5 * math.sqrt(len(subset)) + 1
        )
