"""Test market basket analysis against brute-force pair and itemset counts."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.operators.baskets import Baskets
from starloom.operators.joins import BROADCAST_SETTING
from starloom.reports import baskets, queries
from starloom.schemas import SALES
from starloom.session import setting
from starloom.sources.inputs import read_input
from tests import brute_force
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def lines():
    rng = Random(2)
    sizes = [1, 2, 3, 4] * 12 + [7, 9, 12, 15, 20, 60]
    random_lines = [
        (f"o{order}", f"p{rng.randrange(22)}")
        for order, size in enumerate(sizes)
        for _ in range(size)
    ]
    return [
        *random_lines,
        *[("one product", "alone")] * 9,
        (None, "p1"),
        ("o1", None),
        ("", ""),
        ("", "p2"),
    ]


@pytest.fixture(scope="module")
def orders(spark, lines):
    return Baskets.of(
        make_df(spark, "number string, product string", lines),
        "number",
        "product",
        narrow_lines=4,
    )


def _assert_matches_reference_pagerank(ranked_df, lines, iterations):
    expected = brute_force.page_rank(
        brute_force.group_distinct_values(lines).values(), iterations
    )
    assert sorted(ranked_df.collect()) == [
        (product, neighbours, pytest.approx(score, rel=1e-9))
        for product, (neighbours, score) in sorted(expected.items())
    ]


def test_bundles_match_brute_force_for_wide_and_narrow_orders(lines, orders):
    product_sets = brute_force.group_distinct_values(lines).values()
    expected = [
        (*products, *[None] * (4 - size), size, count, count / len(product_sets))
        for size in (2, 3, 4)
        for products, count in brute_force.count_itemsets(product_sets, size).items()
        if count >= 3
    ]
    assert any(row[3] for row in expected)
    assert to_multiset(baskets.bundles(orders, min_orders=3)) == to_multiset(expected)


def test_centrality_matches_reference_with_broadcast_disabled(spark, lines, orders):
    with setting(spark, BROADCAST_SETTING, "-1"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        _assert_matches_reference_pagerank(
            baskets.compute_product_centrality(orders, iterations=3), lines, 3
        )


def test_copurchase_rank_matches_reference_on_edge_cases(spark, odd_dir):
    lines = (
        read_input(spark, odd_dir, SALES).select("sls_ord_num", "sls_prd_key").collect()
    )
    _assert_matches_reference_pagerank(
        queries.product_copurchase_rank(spark, odd_dir), lines, 20
    )


@pytest.mark.parametrize(("huge_orders", "small_orders"), [("a", "xy"), ("ab", "x")])
def test_full_catalogue_orders_are_not_exploded_into_pairs(
    spark, huge_orders, small_orders
):
    num_products = 100_000
    huge_df = spark.range(num_products).select(
        F.explode(F.lit(list(huge_orders))), F.col("id").cast("string")
    )
    small_df = make_df(
        spark,
        "sls_ord_num string, sls_prd_key string",
        [(o, p) for o in small_orders for p in "12"],
    )
    orders = baskets.build_order_baskets(small_df.union(huge_df))
    assert to_multiset(
        baskets.pairs(orders).select("product_a", "product_b", "pair_orders")
    ) == to_multiset([("1", "2", 3)])
    ranked_df = baskets.compute_product_centrality(orders, iterations=1)
    assert to_multiset(ranked_df.groupBy("neighbours").count()) == to_multiset(
        [(num_products - 1, num_products)]
    )


def test_edges_are_partitioned_by_target_and_wide_order_pairs_are_not_shuffled(
    spark, orders, written_plans
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        baskets.compute_product_centrality(orders, iterations=1)
    (pairs_plan,) = [plan for plan in written_plans if "REPARTITION_BY_NUM" in plan]
    assert pairs_plan.count("Exchange hashpartitioning") == 1
    assert any(
        re.search(r"hashpartitioning\(other#\d+L, \d+\), REBALANCE", plan)
        for plan in written_plans
    )
