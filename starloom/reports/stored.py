"""Reports over all data in a persisted warehouse, including merged deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.plans.gold import join_fact_to_dimensions
from starloom.plans.silver import silver_reader
from starloom.reports import revenue
from starloom.schemas import SALES
from starloom.session import small_tasks
from starloom.sources.scratch import written
from starloom.sources.warehouse import Warehouse


def _build_category_year_report(warehouse: Warehouse) -> DataFrame:
    report = (
        join_fact_to_dimensions(warehouse, "category", "customer_id")
        .groupBy("category", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_number").alias("order_count"),
            total("sales_amount").alias("revenue"),
            total("quantity").alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    # Limit task size, since each task holds all the distinct orders and buyers in its input.
    with small_tasks(warehouse.silver(SALES).read()):
        return written(report)


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "revenue_by_category_year": _build_category_year_report,
    "revenue_price_volume_mix": lambda warehouse: revenue.compute_price_volume_mix(
        silver_reader(warehouse)
    ),
    "sales_cube": lambda warehouse: revenue.cube(silver_reader(warehouse)),
    "monthly_sales_trend": lambda warehouse: revenue.compute_monthly_trend(
        silver_reader(warehouse)(SALES)
    ),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report from :data:`REPORTS` using only data the warehouse has stored and published."""
    return REPORTS[name](warehouse)
