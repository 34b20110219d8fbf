"""Run all delivery streams of a warehouse. Intended to be scheduled as often as deliveries arrive."""

from starloom.incremental.members import get_journal_keys
from starloom.plans.gold import DIMENSIONS
from starloom.plans.silver import Layer
from starloom.schemas import CUSTOMER_DELIVERIES, PRODUCT_DELIVERIES, SALES_DELIVERIES
from starloom.sources.warehouse import Warehouse
from starloom.streaming import dimensions, lines, matches, orders


def ingest_new_deliveries(
    warehouse: Warehouse, read_stream: Layer, *, compact: bool = False
) -> None:
    """Ingest the sales, customer and product deliveries that have arrived since the last run.

    The fact journal uses stable surrogate keys, which are first assigned to any new dimension members in silver.
    If ``compact`` is set, superseded rows are then removed from the upserted tables to speed up reads.
    """
    sales = read_stream(SALES_DELIVERIES)
    customers = read_stream(CUSTOMER_DELIVERIES)
    dimension_keys = [get_journal_keys(warehouse, name) for name in DIMENSIONS]
    lines.append_fact_journal(warehouse, sales, *dimension_keys)
    lines.append_distinct_lines(warehouse, sales)
    matches.append_customer_matches(warehouse, sales, customers)
    upserted_tables = [
        dimensions.upsert_customers(warehouse, customers),
        dimensions.upsert_product_versions(warehouse, read_stream(PRODUCT_DELIVERIES)),
        lines.upsert_delivery_quality(warehouse, sales),
        orders.upsert_order_status(warehouse, sales),
        orders.upsert_daily_revenue(warehouse, sales),
    ]
    if compact:
        for table in upserted_tables:
            table.compact()
