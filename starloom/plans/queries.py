"""Layer load queries that run against a data directory. All writes go to a scratch warehouse."""

from contextlib import suppress

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.operators.projection import labelled_union
from starloom.plans import gold
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.inventory import profile_gold, read_numbered_log
from starloom.plans.silver import (
    bootstrap_silver,
    load_silver,
    load_silver_table,
    silver_reader,
)
from starloom.schemas import (
    CATEGORIES,
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.inputs import read_input
from starloom.sources.scratch import eager_checkpoint
from starloom.sources.tables import TableNotEmptyError
from starloom.sources.warehouse import Warehouse

_LOG_COLUMNS = ("step_no", "procedure_name", "step_name", "status", "rows_affected")


def _load_and_read_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_silver_table(warehouse, table, read_input(spark, data_dir, table), RUN_DATE)
    return silver_reader(warehouse)(table)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the latest record per customer, with trimmed names and decoded marital status and gender."""
    return _load_and_read_silver(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product versions, with split keys, numeric costs and contiguous validity periods."""
    return _load_and_read_silver(spark, data_dir, PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the sales lines, with parsed dates and repaired amounts and prices."""
    return _load_and_read_silver(spark, data_dir, SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return ERP birthdates and genders, with customer keys normalized to the CRM format."""
    return _load_and_read_silver(spark, data_dir, DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return ERP customer countries, with customer keys normalized to the CRM format."""
    return _load_and_read_silver(spark, data_dir, LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product categories, with a boolean maintenance flag."""
    return _load_and_read_silver(spark, data_dir, CATEGORIES)


def _register_temp_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with ERP attributes and dense surrogate keys, and register it as a temp view."""
    customers = gold.dimension(
        spark, gold.DIM_CUSTOMERS, Extracts(spark, data_dir).silver
    )
    return _register_temp_view(gold.DIM_CUSTOMERS, customers)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current product dimension with categories and dense surrogate keys, and register it as a temp view."""
    products = gold.dimension(
        spark, gold.DIM_PRODUCTS, Extracts(spark, data_dir).silver
    )
    return _register_temp_view(gold.DIM_PRODUCTS, products)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with customer and product surrogate keys, and register it as a temp view."""
    silver = Extracts(spark, data_dir).silver
    customers, products = (
        gold.dimension(spark, name, silver) for name in gold.DIMENSIONS
    )
    return _register_temp_view(
        gold.FACT_SALES, gold.build_sales_fact(silver(SALES), customers, products)
    )


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all silver tables and return the run's audit log."""
    warehouse = Warehouse.scratch(spark)
    load_silver(warehouse, RUN_DATE, raw=Extracts(spark, data_dir).raw)
    return read_numbered_log(warehouse).select(*_LOG_COLUMNS)


def refresh_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, stopping at the first conversion error, and return the audit log including any failed step."""
    warehouse = Warehouse.scratch(spark)
    with suppress(SparkRuntimeException):
        load_silver(warehouse, RUN_DATE, raw=Extracts(spark, data_dir).raw, strict=True)
    return read_numbered_log(warehouse).select(
        *_LOG_COLUMNS, F.col("error").isNotNull().alias("has_error")
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, publish the three gold views, and return row and null counts for each view's columns."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_silver(warehouse, Extracts(spark, data_dir).raw, RUN_DATE)
    gold.publish_star_views(warehouse)
    return profile_gold(warehouse)


def materialize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema and return totals and resolved foreign key counts per order month."""
    warehouse = Warehouse.scratch(spark)
    gold.materialize_star(warehouse, Extracts(spark, data_dir).silver)
    return (
        gold.join_fact_to_dimensions(warehouse, "customer_id", "product_line")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("line_count"),
            total("sales_amount").alias("sales_amount"),
            total("quantity").alias("quantity"),
            # Neither column is ever null in its dimension, so these count the matched rows.
            F.count("customer_id").alias("with_customer"),
            F.count("product_line").alias("with_product"),
        )
    )


def load_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each write disposition against one bronze table and return the outcome and counts after each action.

    The actions are: load the extract, attempt to load the deliveries into the non-empty table, reset the table, load
    the deliveries, and overwrite with the extract.
    """
    extract, deliveries = (
        read_input(spark, data_dir, name) for name in (CUSTOMERS, CUSTOMER_DELIVERIES)
    )
    table = Warehouse.scratch(spark).bronze(CUSTOMERS)

    def snapshot_counts(outcome: str) -> DataFrame:
        counts = F.count("*").alias("row_count"), F.count_distinct("cst_id").alias(
            "id_count"
        )
        return eager_checkpoint(
            table.read().agg(F.lit(outcome).alias("outcome"), *counts)
        )

    def try_load(df: DataFrame) -> DataFrame:
        try:
            table.load_if_empty(df)
        except TableNotEmptyError:
            return snapshot_counts("refused")
        return snapshot_counts("written")

    snapshots = [try_load(extract), try_load(deliveries)]
    table.reset()
    snapshots += [snapshot_counts("reset"), try_load(deliveries)]
    table.replace(extract)
    snapshots.append(snapshot_counts("written"))
    return labelled_union("action_no", dict(enumerate(snapshots, start=1)))
