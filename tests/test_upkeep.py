"""Tests for warehouse maintenance: reopening, rollback, erasure and compaction. All customer data is synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from starloom.incremental.deliveries import apply_deliveries
from starloom.incremental.members import get_journal_keys
from starloom.plans import gold
from starloom.plans.extracts import RUN_DATE
from starloom.plans.silver import load_silver, load_silver_table
from starloom.schemas import (
    AUDIT_LOG,
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    SALES,
    SALES_DELIVERIES,
    SILVER_SCHEMAS,
)
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from starloom.upkeep.erasure import erase_inactive
from starloom.upkeep.journal import compact_journal, append_deliveries_to_journal
from tests.shop import SHOP_TABLES
from tests.support import to_multiset, make_df

DELIVERY_TIMESTAMP = datetime(2025, 6, 1, tzinfo=UTC)
RESTATED_SALE = ("SO1", "P-1", 10, 20250601, 0, 0, 30, 3, 10, DELIVERY_TIMESTAMP)


def _make_layer(spark, tables):
    return lambda table: make_df(spark, table, tables.get(table, []))


def _load_warehouse(warehouse, tables):
    warehouse.store_all(
        "bronze",
        {name: _make_layer(warehouse.spark, tables)(name) for name in BRONZE_SCHEMAS},
    )
    load_silver(warehouse, RUN_DATE)


def _reopen_with_new_prefix(warehouse):
    return Warehouse(warehouse.spark, warehouse.location, f"later_{uuid4().hex}")


def _silver(warehouse):
    return {
        name: to_multiset(warehouse.read("silver", name)) for name in SILVER_SCHEMAS
    }


def _files(warehouse, pattern="*.parquet"):
    return {
        path: path.stat().st_mtime_ns
        for path in Path.from_uri(warehouse.location).rglob(pattern)
    }


def test_reopened_warehouse_preserves_files_timestamps_inserts_and_exposes_them_in_gold(
    spark, warehouse
):
    _load_warehouse(warehouse, SHOP_TABLES)
    gold.publish_star_views(warehouse)
    apply_deliveries(warehouse, _make_layer(spark, {SALES_DELIVERIES: [RESTATED_SALE]}))
    files_before = _files(warehouse, "*")
    reopened = _reopen_with_new_prefix(warehouse)
    assert _files(reopened, "*") == files_before and _silver(reopened) == _silver(
        warehouse
    )
    assert reopened.read("silver", AUDIT_LOG).count() == 8 and to_multiset(
        reopened.read("bronze", SALES)
    ) == to_multiset(SHOP_TABLES[SALES])

    for name, schema in SILVER_SCHEMAS.items():
        spark.sql(
            f"INSERT INTO {reopened.prefix}_silver.{name} ({schema.names[0]}) VALUES (5)"
        )
        assert reopened.read("silver", name).filter("dwh_create_date IS NULL").isEmpty()
    fact_df = spark.sql(
        f"SELECT order_number, customer_key FROM {reopened.prefix}_gold.fact_sales"
    )
    assert to_multiset(fact_df) == to_multiset([("SO1", 2), ("SO2", None), ("5", None)])


def test_two_failed_loads_preserve_sales_and_rollback_restores_last_good_state(
    spark, warehouse
):
    _load_warehouse(warehouse, SHOP_TABLES)
    last_good_state = _silver(warehouse)
    invalid_tables = {SALES: [("SO3", "P-1", 10, 20230231, 0, 0, 1, 1, 1)]}
    for _ in range(2):
        with pytest.raises(SparkRuntimeException):
            load_silver(
                warehouse, RUN_DATE, raw=_make_layer(spark, invalid_tables), strict=True
            )
    assert (
        to_multiset(warehouse.read("silver", SALES)) == last_good_state[SALES]
        and warehouse.read("silver", CUSTOMERS).isEmpty()
    )
    with pytest.raises(RuntimeError, match="unfinished"):
        erase_inactive(spark, warehouse.location, RUN_DATE, prefix=warehouse.prefix)

    reopened = _reopen_with_new_prefix(warehouse)
    for _ in range(2):
        reopened.roll_back()
        assert _silver(reopened) == last_good_state
    assert reopened.read("silver", AUDIT_LOG).filter("status = 'FAILED'").count() == 2
    load_silver(reopened, RUN_DATE, raw=_make_layer(spark, {}), resume=True)
    reopened.roll_back()
    assert not any(_silver(reopened).values())


def test_rerun_of_interrupted_erasure_purges_customer_from_all_files(
    spark, warehouse, monkeypatch
):
    old_date = date(2020, 1, 1)
    cutoff = date(2023, 1, 1)
    tables = {
        CUSTOMERS: [
            (1, "Cgone", "Igone", "Elm", "S", "M", old_date),
            (1, "Cshared", "Igone", "Elm", "S", "M", date(2019, 1, 1)),
            (2, "Cshared", "Buys", "Oak", "S", "M", old_date),
            (3, "C3", "Undated", "Ash", "S", "M", None),
        ],
        SALES: [
            ("SO1", "P", 1, 20221231, 0, 0, 5, 1, 5),
            ("SO2", "P", 2, 20230101, 0, 0, 7, 1, 7),
        ],
        DEMOGRAPHICS: [("NASCgone", old_date, "M"), ("NASCshared", old_date, "F")],
        LOCATIONS: [("C-gone", "DE"), (None, "US")],
    }
    for _ in range(2):
        _load_warehouse(warehouse, tables)
    gold.materialize_star(warehouse)
    original_replace = Table.replace

    def fail_on_last_table(table, rows):
        if table.name.endswith(f"silver.{CUSTOMERS}"):
            raise InterruptedError
        return original_replace(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_last_table)
        erase_inactive(spark, warehouse.location, cutoff, prefix=warehouse.prefix)
    rerun_report_df = erase_inactive(
        spark, warehouse.location, cutoff, prefix=warehouse.prefix
    )
    assert to_multiset(rerun_report_df.filter("rows_erased > 0")) == to_multiset(
        [("silver", CUSTOMERS, 3, 2, 1)]
    )
    assert not any(
        "gone" in str(pq.ParquetFile(path).read().to_pylist())
        for path in _files(warehouse)
    )
    fact_df = warehouse.read("gold", gold.FACT_SALES)
    assert to_multiset(fact_df.select("customer_key", "sales_amount")) == to_multiset(
        [(None, 5), (1, 7)]
    )
    load_silver(warehouse, RUN_DATE)
    assert to_multiset(
        warehouse.read("silver", CUSTOMERS).select("cst_id")
    ) == to_multiset([(2,), (3,)])
    assert to_multiset(
        warehouse.read("silver", DEMOGRAPHICS).select("cid")
    ) == to_multiset([("Cshared",)])


def test_compaction_after_failure_preserves_rows_and_skips_single_file_partition(
    spark, warehouse, monkeypatch
):
    sales_lines = [
        (*RESTATED_SALE[:-1], DELIVERY_TIMESTAMP + timedelta(hours=hour))
        for hour in (0, 1, 1, 5, 23, 24, 24)
    ]
    journal = append_deliveries_to_journal(
        warehouse, make_df(spark, SALES_DELIVERIES, sales_lines).repartition(3)
    )
    rows_before = to_multiset(journal.read())
    skipped_files = _files(warehouse, "*06-02/*.parquet")
    assert len(_files(warehouse)) == 5
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_insert", lambda *args, **kwargs: 1 / 0)
        compact_journal(warehouse)
    daily_summary_df = compact_journal(_reopen_with_new_prefix(warehouse)).select(
        "deliveries", "line_count", "sales_amount", "files_after"
    )
    assert (
        to_multiset(daily_summary_df) == to_multiset([(4, 5, 150, 1), (1, 2, 60, 1)])
        and to_multiset(journal.read()) == rows_before
    )
    assert (
        _files(warehouse, "*06-02/*.parquet") == skipped_files
        and len(_files(warehouse, "delivery_date=*/*.parquet")) == 2
    )


def test_journal_keys_stay_stable_when_lower_customer_id_is_added(spark, warehouse):
    for customer_ids, expected in (
        ([20, 30], [(1, 20), (2, 30)]),
        ([10, 30, 40], [(1, 20), (2, 30), (3, 10), (4, 40)]),
    ):
        load_silver_table(
            warehouse,
            CUSTOMERS,
            make_df(
                spark,
                CUSTOMERS,
                [{"cst_id": customer_id} for customer_id in customer_ids],
            ),
            RUN_DATE,
        )
        assert to_multiset(
            get_journal_keys(warehouse, gold.DIM_CUSTOMERS)
        ) == to_multiset(expected)
