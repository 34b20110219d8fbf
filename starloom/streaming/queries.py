"""Stream a data directory into a scratch warehouse. Each job processes all available data and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.extracts import Extracts
from starloom.plans.gold import materialize_dimensions
from starloom.schemas import (
    CUSTOMER_DELIVERIES,
    FEED_LINES,
    LOAD_TIMESTAMP_COLUMN,
    PRODUCT_DELIVERIES,
    SALES_DELIVERIES,
)
from starloom.sources.inputs import stream_input
from starloom.sources.warehouse import Warehouse
from starloom.streaming import dimensions, lines, matches, orders


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed sales files and return their valid records, cleansed."""
    landed_lines = stream_input(spark, data_dir, FEED_LINES)
    return (
        lines.append_landed_sales(Warehouse.scratch(spark), landed_lines)
        .read()
        .drop(LOAD_TIMESTAMP_COLUMN)
    )


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered sales line with surrogate keys from the dimensions built from the extracts."""
    warehouse = Warehouse.scratch(spark)
    deliveries = stream_input(spark, data_dir, SALES_DELIVERIES)
    customers, products = materialize_dimensions(
        warehouse, Extracts(spark, data_dir).silver
    )
    return lines.append_fact_journal(warehouse, deliveries, customers, products).read()


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered sales lines with duplicates removed."""
    return lines.append_distinct_lines(
        Warehouse.scratch(spark), stream_input(spark, data_dir, SALES_DELIVERIES)
    ).read()


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and data quality metrics for sales deliveries in six-hour sliding windows."""
    deliveries = stream_input(spark, data_dir, SALES_DELIVERIES)
    return lines.upsert_delivery_quality(Warehouse.scratch(spark), deliveries).read()


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleansed record for each customer in the deliveries."""
    deliveries = stream_input(spark, data_dir, CUSTOMER_DELIVERIES)
    return dimensions.upsert_customers(Warehouse.scratch(spark), deliveries).read()


def stream_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered product versions, with correct end dates regardless of arrival order."""
    deliveries = stream_input(spark, data_dir, PRODUCT_DELIVERIES)
    return dimensions.upsert_product_versions(
        Warehouse.scratch(spark), deliveries
    ).read()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each order after all its restatements."""
    return orders.upsert_order_status(
        Warehouse.scratch(spark), stream_input(spark, data_dir, SALES_DELIVERIES)
    ).read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order date, based on the latest statement of each order."""
    deliveries = stream_input(spark, data_dir, SALES_DELIVERIES)
    return (
        orders.upsert_daily_revenue(Warehouse.scratch(spark), deliveries)
        .read()
        .filter("line_count > 0")
    )


def stream_match_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching order and customer deliveries that are within 48 hours of each other."""
    sales, customers = (
        stream_input(spark, data_dir, name)
        for name in (SALES_DELIVERIES, CUSTOMER_DELIVERIES)
    )
    return matches.append_customer_matches(
        Warehouse.scratch(spark), sales, customers
    ).read()
