"""Streaming jobs that process individual sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_int_date, utc_date
from starloom.landing.loading import split_valid_and_rejected
from starloom.plans.cleansing import cleanse_sales
from starloom.plans.gold import build_sales_fact
from starloom.plans.silver import with_load_timestamp
from starloom.schemas import BRONZE_SCHEMAS, SALES
from starloom.sources.batches import UpsertTable
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.sinks import append_stream, upsert_stream

# A line is late if it is delivered more than this many days after its order date.
DAYS_TO_DELIVER = 3


def append_landed_sales(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Cleanse valid records from landed sales files into silver, and quarantine rejected records in bronze."""
    valid_df, rejected_df = split_valid_and_rejected(lines, SALES)
    append_stream(warehouse, "bronze", "streamed_sales_quarantine", rejected_df)
    return append_stream(
        warehouse,
        "silver",
        "streamed_sales",
        with_load_timestamp(cleanse_sales(valid_df)),
    )


def append_fact_journal(
    warehouse: Warehouse,
    deliveries: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> Table:
    """Append every delivered line to the fact journal, cleansed and with customer and product surrogate keys."""
    fact_df = build_sales_fact(
        cleanse_sales(deliveries), customers, products, "delivered_ts"
    )
    return append_stream(warehouse, "gold", "sales_journal", fact_df)


def append_distinct_lines(warehouse: Warehouse, deliveries: DataFrame) -> Table:
    """Append deduplicated raw lines, dropping duplicates no matter how often or how late they are resent."""
    distinct_lines = deliveries.select(*BRONZE_SCHEMAS[SALES].names).distinct()
    return append_stream(warehouse, "bronze", "distinct_sales_lines", distinct_lines)


def upsert_delivery_quality(warehouse: Warehouse, deliveries: DataFrame) -> UpsertTable:
    """Upsert counts of lines and data quality violations for six-hour sliding windows starting every UTC hour."""
    order_date = parse_int_date(F.col("sls_order_dt"))
    has_valid_amounts = F.expr(
        "sls_quantity > 0 AND sls_price > 0 AND try_multiply(sls_quantity, sls_price) = sls_sales"
    )
    violations = {
        "undated_lines": order_date.isNull(),
        "late_lines": F.datediff(utc_date(F.col("delivered_ts")), order_date)
        > DAYS_TO_DELIVER,
        "keyless_lines": F.isnull("sls_ord_num")
        | F.isnull("sls_prd_key")
        | F.isnull("sls_cust_id"),
        "bad_money_lines": ~has_valid_amounts.eqNullSafe(True),
    }
    window_counts = (
        deliveries.withColumns(violations)
        .groupBy(F.window("delivered_ts", "6 hours", "1 hour"))
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(name).alias(name) for name in violations)
        )
        .select(F.col("window.start").alias("window_start"), "line_count", *violations)
    )
    return upsert_stream(
        warehouse, "gold", "delivery_quality", window_counts, ["window_start"]
    )
