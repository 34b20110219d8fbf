"""Tests for the physical plan properties that determine load performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.crosscheck import crosscheck_sql
from starloom.incremental.deliveries import merge_sales_deliveries
from starloom.operators import joins
from starloom.plans import gold, keyed_sales
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.queries import fact_sales
from starloom.plans.silver import bootstrap_silver, load_silver_table
from starloom.reports import queries as reports
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    SALES,
    SALES_DELIVERIES,
)
from starloom.session import setting
from starloom.sources.feeds import read_feed
from starloom.sources.tables import Table
from starloom.streaming.queries import stream_fact_sales
from tests.support import assert_matches_sql, make_df, physical_plan, write_feeds


@pytest.fixture
def silver(spark, odd_dir):
    return Extracts(spark, odd_dir).silver


@pytest.mark.parametrize("table", [SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES])
def test_row_level_rules_run_in_single_codegen_stage(silver, table):
    plan = physical_plan(silver(table))
    assert "*(1) Project" in plan and "Exchange" not in plan


def test_sales_parsing_and_cleansing_stay_under_jit_method_size_limit(
    spark, silver, tmp_path
):
    # The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is several times slower.
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        for df in (read_feed(spark, write_feeds(tmp_path, {}), SALES), silver(SALES)):
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            r"maxMethodCodeSize:(\d+)", physical_plan(df, "codegen")
                        ),
                    )
                )
                < 8000
            )


def test_customers_are_partially_aggregated_before_single_shuffle(silver):
    _, map_side_plan = physical_plan(silver(CUSTOMERS)).split("Exchange")
    assert "partial_min" in map_side_plan


@pytest.mark.parametrize("name", [gold.DIM_CUSTOMERS, gold.DIM_PRODUCTS])
def test_dimension_shuffles_only_aggregates_to_single_partition(spark, silver, name):
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n(.*)",
        physical_plan(gold.dimension(spark, name, silver)),
    )
    assert exchange_inputs and all("Aggregate" in node for node in exchange_inputs)


def test_report_prunes_columns_and_uses_only_broadcast_joins(spark, odd_dir):
    plan = physical_plan(reports.revenue_by_category_year(spark, odd_dir))
    assert "sls_ship_dt" not in plan and "sls_due_dt" not in plan
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 2


def test_month_filter_prunes_materialized_fact_partitions(warehouse, silver):
    gold.materialize_star(warehouse, silver)
    plan = physical_plan(
        warehouse.read("gold", gold.FACT_SALES).where("order_month = DATE '2024-03-01'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-03-01", plan)


def test_fact_view_reads_only_keys_and_is_correct_with_chunked_dimension_members(
    spark, warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(keyed_sales, "KEYS_PER_PIECE", 2)
    monkeypatch.setattr(keyed_sales, "SPREAD_MEMBERS", 2)
    bootstrap_silver(warehouse, Extracts(spark, odd_dir).raw, RUN_DATE)
    gold.publish_star_views(warehouse)
    fact_df = warehouse.read("gold", gold.FACT_SALES)
    assert not re.search(
        "cst_firstname|cst_lastname|bdate|cntry|prd_nm", physical_plan(fact_df)
    )
    assert_matches_sql(fact_df, crosscheck_sql(gold.FACT_SALES), odd_dir)


def test_fact_view_splits_skewed_sales_dimension_and_null_keys_across_tasks(
    spark, warehouse
):
    # Customer 0 has a third of the sales lines, and another third have a null customer ID.
    # Customer 1 has one sales line that fans out to 40,000 dimension rows.
    customer_ids_df = spark.range(2000)
    line_ids_df = spark.range(60_000, numPartitions=8)
    tables = {
        CUSTOMERS: customer_ids_df.selectExpr("id AS cst_id", "string(id) AS cst_key"),
        DEMOGRAPHICS: spark.range(40_000).selectExpr("'1' AS cid"),
        SALES: line_ids_df.selectExpr(
            "string(id) AS sls_ord_num",
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS sls_cust_id",
        ),
    }

    def read_raw(name):
        return make_df(spark, name, []).unionByName(
            tables.get(name, make_df(spark, name, [])), allowMissingColumns=True
        )

    bootstrap_silver(warehouse, read_raw, RUN_DATE)
    gold.publish_star_views(warehouse)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
        ),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3"),
    ):
        fact_pdf = (
            warehouse.read("gold", gold.FACT_SALES)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    order_number = fact_pdf.order_number.astype(int)
    for is_hot, expected_count in (
        (fact_pdf.customer_key == 1, 20_000),
        (order_number == 1, 40_000),
        (order_number % 3 == 2, 20_000),
    ):
        assert (
            is_hot.sum() == expected_count
            and fact_pdf.task[is_hot].value_counts().max() < 0.55 * expected_count
        )


@pytest.mark.parametrize("limit", ["0", "600"])
def test_fact_view_broadcasts_products_within_size_limit(
    spark, warehouse, odd_dir, limit
):
    bootstrap_silver(warehouse, Extracts(spark, odd_dir).raw, RUN_DATE)
    with setting(spark, joins.BROADCAST_SETTING, limit):
        gold.publish_star_views(warehouse)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        fact_df = warehouse.read("gold", gold.FACT_SALES)
        assert re.search(r"BroadcastHashJoin \[sls_prd_key", physical_plan(fact_df))
        assert_matches_sql(fact_df, crosscheck_sql(gold.FACT_SALES), odd_dir)


def test_fact_uses_shuffled_hash_join_for_dimensions_too_large_to_broadcast(
    spark, warehouse, silver
):
    gold.materialize_star(warehouse, silver)
    with setting(spark, joins.BROADCAST_SETTING, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        plan = physical_plan(
            gold.join_fact_to_dimensions(warehouse, "country", "category")
        )
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def test_first_merge_after_full_load_writes_sales_once(
    spark, warehouse, odd_dir, monkeypatch
):
    read_raw = Extracts(spark, odd_dir).raw
    load_silver_table(warehouse, SALES, read_raw(SALES), RUN_DATE)
    monkeypatch.setattr(
        Table, "rewrite", lambda *_: pytest.fail("Months were written again")
    )
    merge_sales_deliveries(warehouse, read_raw(SALES_DELIVERIES))
    merged_df = warehouse.read("silver", SALES).drop(
        LOAD_TIMESTAMP_COLUMN, "order_month"
    )
    assert_matches_sql(merged_df, crosscheck_sql("merge_sales_orders"), odd_dir)


def test_fact_view_does_not_sort_sales_lines(spark, warehouse):
    gold.publish_star_views(warehouse)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert not re.search(
            r"Sort \[.*sls_", physical_plan(warehouse.read("gold", gold.FACT_SALES))
        )
