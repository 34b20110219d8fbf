"""Match order deliveries to customer deliveries, regardless of which arrives first.

A stream-stream join would hold all orders of a hot key, such as a walk-in account, in a single task's state. Instead,
the stream only deduplicates, and each micro-batch is matched using batch joins, which can split skewed keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.batches import BatchLog
from starloom.sources.warehouse import Warehouse
from starloom.streaming.sinks import for_each_update


def append_customer_matches(
    warehouse: Warehouse,
    sales_deliveries: DataFrame,
    customer_deliveries: DataFrame,
    within: timedelta = timedelta(hours=48),
) -> BatchLog:
    """Match each order delivery to every delivery of its customer at most ``within`` earlier or later.

    A match is appended by the batch in which the second of its two deliveries arrives.
    """
    tolerance_micros = within // timedelta(microseconds=1)
    micros = F.unix_micros("delivered_ts").alias("micros")
    orders = sales_deliveries.select("sls_ord_num", "sls_cust_id", micros).toDF(
        "order_number", "customer_id", "micros"
    )
    customers = customer_deliveries.select(F.col("cst_id").alias("customer_id"), micros)
    deliveries = (
        orders.dropna()
        .unionByName(customers.dropna(), allowMissingColumns=True)
        .distinct()
    )
    delivery_log = BatchLog(
        warehouse, "bronze", "order_and_customer_deliveries", deliveries.schema
    )
    matches = BatchLog(
        warehouse,
        "silver",
        "order_customer_matches",
        _join_on_time_bucket(
            delivery_log.read(), delivery_log.read(), tolerance_micros
        ).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_log.write(batch_df, batch_id)
        new_df = delivery_log.batch(batch_id)
        lower_bound, upper_bound = new_df.agg(
            F.min("micros") - tolerance_micros, F.max("micros") + tolerance_micros
        ).first()
        # Parquet statistics let this filter skip batches outside the time range.
        history_df = delivery_log.read(before=batch_id).filter(
            F.col("micros").between(lower_bound, upper_bound)
        )
        matches.write(
            _join_on_time_bucket(
                new_df, history_df.union(new_df), tolerance_micros
            ).union(_join_on_time_bucket(history_df, new_df, tolerance_micros)),
            batch_id,
        )

    for_each_update(warehouse, "order_customer_matches", deliveries, process_batch)
    return matches


def _join_on_time_bucket(
    order_source: DataFrame, customer_source: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Join on customer id and time bucket, exploding each customer delivery into the two buckets it can match."""

    def time_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(2 * tolerance_micros))

    order_micros = F.col("micros")
    customer_micros = F.col("recorded")
    orders = order_source.filter("order_number IS NOT NULL").withColumn(
        "slot", time_bucket(order_micros)
    )
    customers = (
        customer_source.filter("order_number IS NULL")
        .selectExpr("customer_id", "micros AS recorded")
        .withColumn(
            "slot",
            F.explode(
                F.array(
                    time_bucket(customer_micros - tolerance_micros),
                    time_bucket(customer_micros + tolerance_micros),
                )
            ),
        )
    )
    return lookup(
        orders,
        customers,
        ["customer_id", "slot"],
        "inner",
        also=F.abs(order_micros - customer_micros) <= tolerance_micros,
    ).select(
        "order_number",
        "customer_id",
        F.timestamp_micros(order_micros).alias("order_ts"),
        F.timestamp_micros(customer_micros).alias("customer_ts"),
        (customer_micros > order_micros).alias("customer_was_late"),
    )
