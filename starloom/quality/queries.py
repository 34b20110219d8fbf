"""Data quality report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.gold import materialize_star
from starloom.plans.silver import bootstrap_silver
from starloom.quality import keys, products, sales, values
from starloom.quality.integrity import run_integrity_checks
from starloom.schemas import BRONZE_SCHEMAS, PRODUCTS, SALES
from starloom.sources.inputs import read_input
from starloom.sources.warehouse import Warehouse


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, blanks, padding, distinct values and the most frequent value."""
    return values.profile_columns(
        {table: read_input(spark, data_dir, table) for table in BRONZE_SCHEMAS}
    )


def code_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw codes the cleansing rules map and how many rows have unmapped codes."""
    return values.compute_code_coverage(Extracts(spark, data_dir).raw)


def quarantine_unconvertible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would fail a strict load in a scratch warehouse, and return their invalid values."""
    return values.quarantine_unconvertible_rows(
        Warehouse.scratch(spark), Extracts(spark, data_dir).raw
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and whether their rows are identical or conflicting."""
    return keys.find_duplicate_keys(Extracts(spark, data_dir).raw)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched keys in each star schema join."""
    return keys.find_orphan_keys(Extracts(spark, data_dir).silver)


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers and products with multiple dimension rows, and the revenue overcounted in the fact table."""
    return keys.measure_join_fanout(spark, Extracts(spark, data_dir).silver)


def product_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product versions whose raw validity periods overlap, leave gaps, are reversed or are never closed."""
    return products.find_validity_issues(read_input(spark, data_dir, PRODUCTS))


def derive_end_dates_by_raw_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product end dates derived by ordering versions by raw end date and by start date."""
    return products.compare_end_date_orderings(read_input(spark, data_dir, PRODUCTS))


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and revenue by amount and price repair action: kept, filled, changed or nulled."""
    return sales.summarize_repairs(read_input(spark, data_dir, SALES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly line counts and revenue from bronze to gold, attributing each difference to its cause."""
    extracts = Extracts(spark, data_dir)
    return sales.reconcile_monthly_sales(extracts.raw(SALES), extracts.silver)


def order_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with conflicting or duplicate lines."""
    return sales.find_inconsistent_orders(read_input(spark, data_dir, SALES))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales lines priced above five times or below a fifth of the product median, which no repair catches."""
    return sales.find_price_outliers(read_input(spark, data_dir, SALES))


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold into a scratch warehouse and check that row counts and revenue reconcile across layers."""
    warehouse = Warehouse.scratch(spark)
    raw = Extracts(spark, data_dir).raw
    bootstrap_silver(warehouse, raw, RUN_DATE)
    materialize_star(warehouse)
    return run_integrity_checks(warehouse, raw)
