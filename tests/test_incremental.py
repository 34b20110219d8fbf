"""Test that incremental loads give the same tables whether applied at once, batched, replayed or resumed."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from starloom.crosscheck import crosscheck_sql, build_standalone_sql
from starloom.incremental import members
from starloom.incremental.customers import merge_customer_deliveries
from starloom.incremental.deliveries import merge_sales_deliveries
from starloom.incremental.products import merge_product_deliveries
from starloom.incremental.sales import CurrentSales, MonthlySales
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.silver import load_silver_table, silver_reader
from starloom.schemas import (
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    LOAD_TIMESTAMP_COLUMN,
    PRODUCT_DELIVERIES,
    PRODUCTS,
    SALES,
    SALES_DELIVERIES,
)
from starloom.sources.tables import Table
from tests.support import assert_matches_sql


@pytest.fixture
def raw(spark, odd_dir):
    return Extracts(spark, odd_dir).raw


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs a job and interrupts it just before its n-th table rewrite."""

    def run_with_failure(job, fail_at_rewrite):
        original_rewrite = Table.rewrite
        call_counter = count(1)

        def rewrite_or_fail(*args):
            if next(call_counter) == fail_at_rewrite:
                raise InterruptedError
            original_rewrite(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "rewrite", rewrite_or_fail)
            job()

    return run_with_failure


def _halves(deliveries_df):
    is_early = F.expr("delivered_ts < TIMESTAMP '2025-06-02 00:00:00Z'")
    return deliveries_df.filter(is_early), deliveries_df.filter(~is_early)


def test_batched_customer_merge_is_idempotent(warehouse, raw, odd_dir):
    load_silver_table(warehouse, CUSTOMERS, raw(CUSTOMERS), RUN_DATE)
    for batch_df in _halves(raw(CUSTOMER_DELIVERIES)):
        merge_customer_deliveries(warehouse, batch_df)
    assert merge_customer_deliveries(warehouse, raw(CUSTOMER_DELIVERIES)).isEmpty()
    expected_sql = build_standalone_sql(
        "SELECT * EXCLUDE (merge_action) FROM merge_customers"
    )
    assert_matches_sql(silver_reader(warehouse)(CUSTOMERS), expected_sql, odd_dir)


def test_product_merge_recovers_from_failure_between_layers_and_is_idempotent(
    warehouse, raw, odd_dir, stopped
):
    warehouse.bronze(PRODUCTS).replace(raw(PRODUCTS))
    load_silver_table(warehouse, PRODUCTS, raw(PRODUCTS), RUN_DATE)
    stopped(
        lambda: merge_product_deliveries(warehouse, raw(PRODUCT_DELIVERIES)),
        fail_at_rewrite=2,
    )
    for _ in range(2):
        merge_product_deliveries(warehouse, raw(PRODUCT_DELIVERIES))
        assert_matches_sql(
            silver_reader(warehouse)(PRODUCTS),
            crosscheck_sql("merge_product_versions"),
            odd_dir,
        )
    quarantine_df = warehouse.read("bronze", f"{PRODUCT_DELIVERIES}_quarantine").drop(
        "reason"
    )
    assert_matches_sql(
        quarantine_df, "FROM crm_prd_delta WHERE prd_id IS NULL", odd_dir
    )


def test_sales_merge_handles_out_of_order_batches_and_full_reload(
    warehouse, raw, odd_dir
):
    load_silver_table(warehouse, SALES, raw(SALES), RUN_DATE)
    early_df, late_df = _halves(raw(SALES_DELIVERIES))
    for batch_df in (late_df, early_df, late_df):
        merge_sales_deliveries(warehouse, batch_df)
    table = CurrentSales(warehouse).table
    assert_matches_sql(
        table.read().drop(LOAD_TIMESTAMP_COLUMN, "order_month"),
        crosscheck_sql("merge_sales_orders"),
        odd_dir,
    )

    load_silver_table(warehouse, SALES, raw(SALES), RUN_DATE)
    merge_sales_deliveries(warehouse, late_df.limit(0))
    assert_matches_sql(
        table.read().select(*raw(SALES).columns),
        crosscheck_sql("silver_sales"),
        odd_dir,
    )


def test_monthly_summary_recovers_from_failure_between_table_writes(
    spark, warehouse, raw, odd_dir, stopped
):
    summary = MonthlySales(warehouse)
    summary.start_from(Extracts(spark, odd_dir).silver(SALES))
    early_df, _ = _halves(raw(SALES_DELIVERIES))
    stopped(lambda: summary.apply(early_df), fail_at_rewrite=2)
    for batch_df in (early_df, raw(SALES_DELIVERIES)):
        summary.apply(batch_df)
    expected_sql = build_standalone_sql("""
        SELECT order_month, lines_after AS line_count, amount_after AS amount
        FROM restate_monthly_sales WHERE lines_after > 0""")
    assert_matches_sql(summary.table.read(), expected_sql, odd_dir)


def test_surrogate_key_assignment_is_idempotent(warehouse, raw, odd_dir):
    key_map = members.get_customer_key_map(warehouse)
    for batch_df in (
        raw(CUSTOMERS),
        *_halves(raw(CUSTOMER_DELIVERIES)),
        raw(CUSTOMER_DELIVERIES),
    ):
        members.assign_customer_keys(key_map, batch_df)
    expected_sql = build_standalone_sql(
        "SELECT customer_id, customer_key FROM stable_customer_keys"
    )
    assert_matches_sql(key_map.read().drop("first_key"), expected_sql, odd_dir)
