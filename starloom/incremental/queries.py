"""Incremental jobs that load a data directory's extracts into a scratch warehouse and apply its deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental import customers, members
from starloom.incremental.deliveries import apply_deliveries
from starloom.incremental.products import merge_product_deliveries
from starloom.incremental.sales import (
    CurrentSales,
    MonthlySales,
    compare_monthly_summaries,
)
from starloom.operators.ordering import with_dense_key
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.gold import join_fact_to_dimensions
from starloom.plans.silver import bootstrap_silver, load_silver_table, silver_reader
from starloom.schemas import (
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    LOAD_TIMESTAMP_COLUMN,
    PRODUCT_DELIVERIES,
    PRODUCTS,
    SALES,
    SALES_DELIVERIES,
)
from starloom.sources.scratch import eager_checkpoint
from starloom.sources.warehouse import Warehouse


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers after the upsert, each marked as inserted, updated or unchanged."""
    warehouse = Warehouse.scratch(spark)
    read_raw = Extracts(spark, data_dir).raw
    load_silver_table(warehouse, CUSTOMERS, read_raw(CUSTOMERS), RUN_DATE)
    changes = customers.merge_customer_deliveries(
        warehouse, read_raw(CUSTOMER_DELIVERIES)
    )
    actions = changes.selectExpr(
        "cst_id", "if(before IS NULL, 'inserted', 'updated') AS merge_action"
    )
    return (
        silver_reader(warehouse)(CUSTOMERS)
        .join(actions, "cst_id", "left")
        .fillna({"merge_action": "unchanged"})
    )


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes that deliveries make to silver customers, for downstream consumers."""
    extracts = Extracts(spark, data_dir)
    changes = customers.detect_customer_changes(
        extracts.silver(CUSTOMERS), extracts.raw(CUSTOMER_DELIVERIES)
    )
    return customers.explode_changed_fields(changes)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 customer history, with each version's validity dates."""
    read_raw = Extracts(spark, data_dir).raw
    versions = customers.build_customer_scd2(
        read_raw(CUSTOMERS), read_raw(CUSTOMER_DELIVERIES)
    )
    return Warehouse.scratch(spark).store("silver", "customer_history", versions).read()


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's stable surrogate key alongside the key that renumbering by id would assign."""
    keys = members.get_customer_key_map(Warehouse.scratch(spark))
    read_raw = Extracts(spark, data_dir).raw
    members.assign_customer_keys(keys, read_raw(CUSTOMERS))
    prev_max_key = members.assign_customer_keys(keys, read_raw(CUSTOMER_DELIVERIES))
    flagged = keys.read().select(
        "customer_id",
        "customer_key",
        (F.col("customer_key") > prev_max_key).alias("is_new"),
    )
    return with_dense_key(flagged, "renumbered_key", ["customer_id"]).select(
        *flagged.columns, "renumbered_key"
    )


def late_arriving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholders for customers with sales but no extract record, backfilled from deliveries if available."""
    extracts = Extracts(spark, data_dir)
    table = members.store_placeholders(
        Warehouse.scratch(spark), extracts.silver(SALES), extracts.raw(CUSTOMERS)
    )
    members.resolve_placeholders(table, extracts.raw(CUSTOMER_DELIVERIES))
    return table.read()


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver products after upserting new, backdated and corrected versions."""
    warehouse = Warehouse.scratch(spark)
    read_raw = Extracts(spark, data_dir).raw
    warehouse.bronze(PRODUCTS).replace(read_raw(PRODUCTS))
    load_silver_table(warehouse, PRODUCTS, read_raw(PRODUCTS), RUN_DATE)
    merge_product_deliveries(warehouse, read_raw(PRODUCT_DELIVERIES))
    return silver_reader(warehouse)(PRODUCTS)


def merge_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver sales after replacing each delivered order with its latest snapshot."""
    sales = CurrentSales(Warehouse.scratch(spark))
    extracts = Extracts(spark, data_dir)
    sales.start_from(extracts.silver(SALES))
    sales.apply(extracts.raw(SALES_DELIVERIES))
    return sales.table.read().drop(LOAD_TIMESTAMP_COLUMN, "order_month")


def restate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly sales summary before and after applying late-arriving and restated orders."""
    summary = MonthlySales(Warehouse.scratch(spark))
    extracts = Extracts(spark, data_dir)
    summary.start_from(extracts.silver(SALES))
    before = eager_checkpoint(summary.table.read())
    summary.apply(extracts.raw(SALES_DELIVERIES))
    return compare_monthly_summaries(before, summary.table.read())


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries and return the published sales fact joined to the customer and product dimensions."""
    warehouse = Warehouse.scratch(spark)
    read_raw = Extracts(spark, data_dir).raw
    warehouse.bronze(PRODUCTS).replace(read_raw(PRODUCTS))
    bootstrap_silver(warehouse, read_raw, RUN_DATE)
    apply_deliveries(warehouse, read_raw)
    dim_cols = "customer_id", "country", "product_number", "category", "cost"
    return join_fact_to_dimensions(warehouse, *dim_cols).select(
        "order_number", "order_date", "sales_amount", *dim_cols
    )
