"""Tests that jobs holding keys in memory scale task count, rather than task size, with their input."""

import re

import pytest

from starloom import session
from starloom.catalogue import discover_queries
from starloom.crosscheck import crosscheck_sql
from starloom.schemas import SALES
from starloom.sources.inputs import read_input
from tests.support import assert_matches_sql

QUERIES = discover_queries()
TASKS = 10


@pytest.fixture(autouse=True)
def few_rows_per_task(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        session, "ROWS_PER_TASK", read_input(spark, odd_dir, SALES).count() // TASKS
    )


def _min_shuffle_partitions(plan):
    return min(
        map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan))
    )


def test_small_tasks_keeps_lower_limits_and_restores_config(spark):
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", "64KB"):
        original_conf = spark.conf.getAll
        with session.small_tasks(
            spark.range(session.ROWS_PER_TASK * 20), spark.range(1)
        ):
            assert session.get_shuffle_partitions(spark) == 21
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64KB"
            assert (
                spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
                == "8m"
            )
        assert spark.conf.getAll == original_conf


def test_column_profiling_scales_partitions_with_table_size(
    spark, odd_dir, written_plans
):
    name = "profile_bronze_columns"
    assert_matches_sql(QUERIES[name](spark, odd_dir), crosscheck_sql(name), odd_dir)
    assert _min_shuffle_partitions(written_plans[-1]) >= TASKS


def test_orphan_key_report_avoids_joins_and_scales_partitions_with_table_size(
    spark, odd_dir, written_plans
):
    name = "orphan_key_report"
    assert_matches_sql(QUERIES[name](spark, odd_dir), crosscheck_sql(name), odd_dir)
    assert (
        _min_shuffle_partitions(written_plans[-1]) >= TASKS
        and "Join" not in written_plans[-1]
    )


def test_recommendation_scoring_scales_partitions_with_sales_size(
    spark, odd_dir, written_plans
):
    assert not QUERIES["product_recommendations"](spark, odd_dir).isEmpty()
    assert (
        "offer_rank" in written_plans[-1]
        and _min_shuffle_partitions(written_plans[-1]) >= TASKS
    )
