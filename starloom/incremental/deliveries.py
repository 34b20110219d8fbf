"""Incrementally refresh the warehouse between full loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.incremental.customers import merge_customer_deliveries
from starloom.incremental.products import merge_product_deliveries
from starloom.incremental.sales import CurrentSales
from starloom.plans.gold import load_gold
from starloom.plans.silver import Layer
from starloom.schemas import CUSTOMER_DELIVERIES, PRODUCT_DELIVERIES, SALES_DELIVERIES
from starloom.session import run_in_parallel
from starloom.sources.warehouse import Warehouse


def merge_sales_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Merge raw deliveries into silver sales. The first merge after a full load partitions the table by month."""
    sales = CurrentSales(warehouse)
    if sales.table.as_stored().partition_by:
        sales.apply(deliveries)
    else:
        sales.start_from(sales.table.read(), deliveries)


_MERGES: dict[str, Callable[[Warehouse, DataFrame], object]] = {
    CUSTOMER_DELIVERIES: merge_customer_deliveries,
    PRODUCT_DELIVERIES: merge_product_deliveries,
    SALES_DELIVERIES: merge_sales_deliveries,
}


def apply_deliveries(
    warehouse: Warehouse, deliveries: Layer, *, materialize: bool = False
) -> None:
    """Merge customer, product and sales deliveries in parallel, then publish or materialize the gold layer."""
    run_in_parallel(
        warehouse.spark,
        lambda name: _MERGES[name](warehouse, deliveries(name)),
        _MERGES,
    )
    load_gold(warehouse, materialize=materialize)
