"""Maintenance jobs, each run against a scratch warehouse loaded from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental.deliveries import apply_deliveries
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.gold import publish_star_views
from starloom.plans.silver import load_silver
from starloom.reports.stored import run_report
from starloom.schemas import BRONZE_SCHEMAS, SALES_DELIVERIES
from starloom.sources.inputs import read_input
from starloom.sources.warehouse import Warehouse
from starloom.upkeep.erasure import erase_inactive
from starloom.upkeep.journal import compact_journal, append_deliveries_to_journal

INACTIVE_SINCE = date(2023, 6, 1)


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, apply deliveries and report revenue by category and year, in three runs that share only a location."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    apply_deliveries(warehouse.reopened_scratch(), Extracts(spark, data_dir).raw)
    return run_report(warehouse.reopened_scratch(), "revenue_by_category_year")


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers who have not ordered for two years, and return the affected row counts per table."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    return erase_inactive(
        spark, warehouse.location, INACTIVE_SINCE, prefix=warehouse.prefix
    )


def compact_sales_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sales delivery to its own journal files, compact them, and return line and file counts per date."""
    warehouse = Warehouse.scratch(spark)
    append_deliveries_to_journal(
        warehouse, read_input(spark, data_dir, SALES_DELIVERIES)
    )
    return compact_journal(warehouse.reopened_scratch())


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.store_all(
        "bronze", {name: read_input(spark, data_dir, name) for name in BRONZE_SCHEMAS}
    )
    load_silver(warehouse, RUN_DATE)
    publish_star_views(warehouse)
    return warehouse
