"""Queries that run each storage step in isolation, reading a data directory and writing to a scratch warehouse.

Use them to validate a new catalog or file system step by step before running the full load against it.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.projection import labelled_union
from starloom.plans.cleansing import cleanse_sales
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.inventory import read_log_with_row_counts
from starloom.plans.silver import load_silver, with_load_timestamp
from starloom.schemas import (
    CUSTOMERS,
    LOAD_TIMESTAMP_COLUMN,
    PRODUCTS,
    SALES,
    SALES_DELIVERIES,
    SILVER_SCHEMAS,
)
from starloom.session import run_in_parallel
from starloom.sources.inputs import read_input
from starloom.sources.warehouse import Warehouse


def load_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers into a table that must be empty, and return the stored rows."""
    table = Warehouse.scratch(spark).bronze(CUSTOMERS)
    table.load_if_empty(read_input(spark, data_dir, CUSTOMERS))
    return table.read()


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw sales to bronze and read the table back by its catalog name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze(SALES).replace(read_input(spark, data_dir, SALES))
    return warehouse.read("bronze", SALES)


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver sales table and count its rows, non-null load timestamps and distinct load timestamps."""
    table = Warehouse.scratch(spark).silver(SALES)
    table.replace(with_load_timestamp(Extracts(spark, data_dir).silver(SALES)))
    return table.read().agg(
        F.count("*").alias("row_count"),
        F.count(LOAD_TIMESTAMP_COLUMN).alias("stamped_rows"),
        F.count_distinct(LOAD_TIMESTAMP_COLUMN).alias("load_times"),
    )


def silver_insert_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert into the silver tables with plain SQL and count rows with default versus explicit load timestamps."""
    warehouse = Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)

    def insert(name: str, df: DataFrame) -> None:
        spark.sql(
            f"INSERT INTO {warehouse.silver(name).name} ({', '.join(df.columns)}) TABLE {{rows}}",
            rows=df,
        )

    def insert_and_count(name: str) -> DataFrame:
        start_micros = time.time_ns() // 1000
        insert(name, extracts.silver(name))
        is_default = F.unix_micros(LOAD_TIMESTAMP_COLUMN).between(
            start_micros, time.time_ns() // 1000
        )
        if name == SALES:
            insert(
                name,
                cleanse_sales(extracts.raw(SALES_DELIVERIES)).withColumnRenamed(
                    "delivered_ts", LOAD_TIMESTAMP_COLUMN
                ),
            )
        default_ts, explicit_ts = (
            F.when(condition, F.col(LOAD_TIMESTAMP_COLUMN))
            for condition in (is_default, ~is_default)
        )
        return warehouse.read("silver", name).agg(
            F.count("*").alias("row_count"),
            F.count(default_ts).alias("default_rows"),
            F.count_distinct(default_ts).alias("default_times"),
            F.count(explicit_ts).alias("stated_rows"),
            F.max(explicit_ts).alias("last_stated_ts"),
        )

    return labelled_union(
        "table_name",
        dict(
            zip(
                SILVER_SCHEMAS, run_in_parallel(spark, insert_and_count, SILVER_SCHEMAS)
            )
        ),
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of current products over an empty table, then load the table and read the view."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.silver(PRODUCTS)
    query = f"SELECT * EXCEPT ({LOAD_TIMESTAMP_COLUMN}) FROM {table.name} WHERE prd_end_dt IS NULL"
    warehouse.publish_view("gold", "current_products", query)
    table.replace(with_load_timestamp(Extracts(spark, data_dir).silver(PRODUCTS)))
    return warehouse.read("gold", "current_products")


def audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and return the logged and actual row counts for each step."""
    warehouse = Warehouse.scratch(spark)
    load_silver(warehouse, RUN_DATE, raw=Extracts(spark, data_dir).raw)
    return read_log_with_row_counts(warehouse).select(
        "step_name", "status", "rows_affected", "stored_rows"
    )
