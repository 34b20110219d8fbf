"""Tests that streaming output is unaffected by micro-batch boundaries or by replaying a batch after a crash."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMER_DELIVERIES,
    FEED_LINES,
    PRODUCT_DELIVERIES,
    SALES_DELIVERIES,
)
from starloom.sources.batches import BatchLog
from starloom.sources.inputs import stream_input
from starloom.streaming import dimensions, lines, matches, orders
from tests.support import append_input_file, physical_plan

# Maps each SQL statement name to the job that must match its result and the job's streaming source tables.
JOBS = {
    "stream_sales_files": (lines.append_landed_sales, FEED_LINES),
    "stream_fact_sales": (lines.append_fact_journal, SALES_DELIVERIES),
    "stream_drop_resent_lines": (lines.append_distinct_lines, SALES_DELIVERIES),
    "stream_delivery_quality": (lines.upsert_delivery_quality, SALES_DELIVERIES),
    "stream_customer_upsert": (dimensions.upsert_customers, CUSTOMER_DELIVERIES),
    "stream_product_versions": (dimensions.upsert_product_versions, PRODUCT_DELIVERIES),
    "stream_order_status": (orders.upsert_order_status, SALES_DELIVERIES),
    "stream_daily_revenue": (orders.upsert_daily_revenue, SALES_DELIVERIES),
    "stream_match_late_customers": (
        matches.append_customer_matches,
        SALES_DELIVERIES,
        CUSTOMER_DELIVERIES,
    ),
}


def _simulate_crash_before_commit(warehouse, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash between writing and committing it."""
    commit_files = list(
        Path.from_uri(warehouse.location).glob(f"progress/*/commits/*{batch_id}*")
    )
    assert commit_files
    for path in commit_files:
        path.unlink()


@pytest.mark.parametrize(
    "name", ["stream_order_status", "stream_daily_revenue", "stream_product_versions"]
)
def test_stored_rows_read_per_batch_do_not_grow_with_history(
    spark, warehouse, tmp_path, monkeypatch, name
):
    (job, table), delivered_ts, rows_read, original_batch = (
        JOBS[name],
        datetime(2025, 6, 1, tzinfo=UTC),
        [],
        BatchLog.batch,
    )

    def read_and_count_batch(log, batch_id):
        rows_read.append(original_batch(log, batch_id).count())
        return original_batch(log, batch_id)

    monkeypatch.setattr(BatchLog, "batch", read_and_count_batch)
    monkeypatch.setattr(
        BatchLog, "_batches", lambda *_: pytest.fail("A batch has read the whole table")
    )
    for key in "abcd":
        row = {
            "sls_ord_num": key,
            "sls_order_dt": 20250601,
            "prd_key": key,
            "prd_start_dt": delivered_ts.date(),
        }
        append_input_file(tmp_path, table, [row | {"delivered_ts": delivered_ts}])
    sink_table = job(
        warehouse, stream_input(spark, str(tmp_path), table, files_per_batch=1)
    )
    monkeypatch.undo()
    assert max(rows_read, default=0) <= 1 and not sink_table.read().isEmpty()


def test_daily_revenue_uses_native_state_store_without_pandas_udf(
    spark, warehouse, odd_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        orders,
        "for_each_update",
        lambda _, name, df, apply: plans.append(physical_plan(df)),
    )
    orders.upsert_daily_revenue(
        warehouse, stream_input(spark, odd_dir, SALES_DELIVERIES)
    )
    assert "StateStoreSave" in plans[0] and "InPandasWithState" not in plans[0]
