"""Tests for the batch load from CSV feeds to the star schema, including reruns, failures and resuming."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.crosscheck import crosscheck_sql
from starloom.plans import gold, rules
from starloom.plans.bronze import load_bronze
from starloom.plans.extracts import RUN_DATE
from starloom.plans.inventory import read_numbered_log
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.silver import bootstrap_silver, load_silver, load_silver_table
from starloom.quality.integrity import run_integrity_checks
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from tests.odd_tables import generate_edge_case_tables
from tests.shop import SHOP_TABLES
from tests.support import (
    assert_matches_sql,
    to_multiset,
    write_data_dir,
    make_df,
    write_feeds,
)

INVALID_DATE_SALE = ("SO3", "P-1", 10, 20230231, 0, 0, 1, 1, 1)


def _make_layer(spark, tables):
    return lambda table: make_df(spark, table, tables.get(table, []))


def _collect_audit_log(warehouse):
    return sorted(read_numbered_log(warehouse).collect())


def test_refresh_is_idempotent_and_appends_to_audit_log(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables()
    source_dir = write_feeds(tmp_path / "feeds", tables)
    expected_bronze = {
        name: [
            tuple(None if value == "" else value for value in row)
            for row in tables[name]
        ]
        for name in BRONZE_SCHEMAS
    }
    for materialize in (True, False):
        refresh_warehouse(
            spark,
            source_dir,
            warehouse.location,
            RUN_DATE,
            prefix=warehouse.prefix,
            materialize=materialize,
        )

    for name in BRONZE_SCHEMAS:
        assert to_multiset(warehouse.read("bronze", name)) == to_multiset(
            expected_bronze[name]
        )
        assert (
            warehouse.read("silver", name).schema.simpleString()
            == SILVER_SCHEMAS[name].simpleString()
        )
        assert (
            warehouse.read("silver", name)
            .filter(f"{LOAD_TIMESTAMP_COLUMN} IS NULL")
            .isEmpty()
        )
    data_dir = write_data_dir(tmp_path / "fed", **expected_bronze)
    for name in gold.STAR:
        assert_matches_sql(warehouse.read("gold", name), crosscheck_sql(name), data_dir)
    log = _collect_audit_log(warehouse)
    assert len({entry.log_id for entry in log}) == 16
    assert log[8].message == "Starting procedure execution for date: 2025-06-01"
    assert log[11].message.startswith(
        f"Successfully loaded {len(expected_bronze[SALES])} records in "
    )
    assert log[15].message.startswith("Procedure completed successfully in ")


def test_failed_layer_skips_downstream_layers(spark, warehouse, tmp_path):
    source_dir = write_feeds(
        tmp_path / "feeds", SHOP_TABLES | {SALES: [("too", "short")]}
    )
    with pytest.raises(Exception, match="(?i)malformed"):
        refresh_warehouse(
            spark, source_dir, warehouse.location, prefix=warehouse.prefix
        )
    assert not spark.catalog.tableExists(warehouse.name_of("silver", CUSTOMERS))
    assert not spark.catalog.tableExists(warehouse.name_of("gold", gold.FACT_SALES))


def test_strict_load_logs_failure_and_resumes_from_failed_step(
    spark, warehouse, tmp_path
):
    load_bronze(
        warehouse,
        write_feeds(tmp_path / "feeds", SHOP_TABLES | {SALES: [INVALID_DATE_SALE]}),
        infer=True,
    )
    with pytest.raises(SparkRuntimeException, match="20230231"):
        load_silver(warehouse, RUN_DATE, strict=True)
    *earlier_entries, failure = _collect_audit_log(warehouse)
    assert [entry.status for entry in earlier_entries] == [
        "RUNNING",
        "COMPLETED",
        "COMPLETED",
    ]
    assert (failure.status, failure.message) == (
        "FAILED",
        "Error during step: load_silver_crm_sales_details",
    )
    assert "20230231" in failure.error and "Traceback" in failure.stack_trace
    assert warehouse.silver(LOCATIONS).read().isEmpty()

    customer_files = warehouse.silver(CUSTOMERS).read().inputFiles()
    load_silver(warehouse, RUN_DATE, resume=True)
    assert warehouse.silver(CUSTOMERS).read().inputFiles() == customer_files
    assert [entry.rows_affected for entry in _collect_audit_log(warehouse)[4:]] == [
        None,
        1,
        0,
        2,
        1,
        None,
    ]

    load_silver(warehouse, RUN_DATE, resume=True)
    assert warehouse.silver(CUSTOMERS).read().inputFiles() != customer_files


def test_views_reflect_silver_and_duplicate_keys_fan_out_fact_rows(spark, warehouse):
    gold.publish_star_views(warehouse)
    assert warehouse.read("gold", gold.FACT_SALES).isEmpty()
    bootstrap_silver(warehouse, _make_layer(spark, SHOP_TABLES), RUN_DATE)
    fact_df = spark.sql(
        f"SELECT order_number, customer_key, product_key FROM {warehouse.prefix}_gold.fact_sales"
    )
    assert to_multiset(fact_df) == to_multiset(
        [("SO1", 2, 1), ("SO1", 3, 1), ("SO2", None, None)]
    )


def test_stale_star_fails_checks_and_rematerializing_drops_stale_partitions(
    spark, warehouse
):
    bootstrap_silver(warehouse, _make_layer(spark, SHOP_TABLES), RUN_DATE)
    gold.materialize_star(warehouse)
    load_silver_table(
        warehouse, SALES, make_df(spark, SALES, [INVALID_DATE_SALE]), RUN_DATE
    )
    failed_df = (
        run_integrity_checks(warehouse, _make_layer(spark, SHOP_TABLES))
        .filter("NOT passed")
        .drop("passed")
    )
    silver_failures = [(SALES, "rows", 2, 1), (SALES, "revenue", 27, 1)]
    assert to_multiset(failed_df) == to_multiset(
        [
            *silver_failures,
            ("fact_sales", "rows", 1, 3),
            ("fact_sales", "revenue", 1, 47),
        ]
    )
    gold.materialize_star(warehouse)
    assert to_multiset(
        warehouse.read("gold", gold.FACT_SALES).select("order_number", "order_month")
    ) == to_multiset([("SO3", None)])


def test_zeroed_revenue_and_orphan_key_fail_integrity_checks(spark, warehouse):
    bootstrap_silver(warehouse, _make_layer(spark, SHOP_TABLES), RUN_DATE)
    warehouse.silver(SALES).replace(
        warehouse.read("silver", SALES).withColumn("sls_sales", F.lit(0))
    )
    gold.materialize_star(warehouse)
    fact_table = warehouse.stored_table("gold", gold.FACT_SALES)
    fact_table.replace(fact_table.read().replace(3, 99, "customer_key"))
    failed_df = (
        run_integrity_checks(warehouse, _make_layer(spark, SHOP_TABLES))
        .filter("NOT passed")
        .drop("passed")
    )
    assert to_multiset(failed_df) == to_multiset(
        [(SALES, "revenue", 27, 0), ("fact_sales", "resolved_customer_keys", 2, 1)]
    )


def test_product_without_category_is_kept_with_null_flag(spark, tmp_path):
    products = [*SHOP_TABLES[PRODUCTS], (3, "ZZ-ZZ-P-3", "Peg", "1", "M", None, None)]
    flagged_df = rules.coerce_flag(
        spark, write_data_dir(tmp_path, **SHOP_TABLES | {PRODUCTS: products})
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(1, "Yes", True), (2, "Yes", True), (3, None, None)]
    )
