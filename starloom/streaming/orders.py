"""Stateful streaming aggregations over orders.

A *statement* is all lines of an order with the same ``delivered_ts``. Its lines may arrive in different batches. The
stream's keyed state holds the pre-aggregated data that later batches need, so no batch scans the tables' history.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.projection import with_computed
from starloom.plans.cleansing import cleanse_sales
from starloom.session import configure_worker_pythonpath
from starloom.sources.batches import UpsertTable
from starloom.sources.scratch import eager_checkpoint
from starloom.sources.warehouse import Warehouse
from starloom.streaming.sinks import for_each_update

_DAILY_TOTALS_SCHEMA = (
    "order_date date, line_count bigint, order_count bigint, revenue bigint"
)


def _order_lines(deliveries: DataFrame) -> DataFrame:
    lines = cleanse_sales(deliveries.dropna(subset="sls_ord_num"))
    return lines.withColumnsRenamed(
        {"sls_ord_num": "order_number", "sls_order_dt": "order_date"}
    )


def upsert_order_status(warehouse: Warehouse, deliveries: DataFrame) -> UpsertTable:
    """Upsert the status of each order's latest statement (open, partial or shipped) and when it first fully shipped.

    The state holds the line count per statement and, per order, the timestamps of statements with shipped lines and
    with unshipped lines. A batch that adds nothing to an order's latest statement leaves its line count unchanged.
    """
    delivered_ts = F.col("delivered_ts")
    is_shipped = F.isnotnull("sls_ship_dt")
    totals = (
        _order_lines(deliveries)
        .withColumn("statement", F.explode(F.array(delivered_ts, F.lit(None))))
        .groupBy("order_number", "statement")
        .agg(
            F.count("*").alias("lines"),
            F.collect_set(F.when(is_shipped, delivered_ts)).alias("shipped"),
            F.collect_set(F.when(~is_shipped, delivered_ts)).alias("unshipped"),
        )
    )
    schema = _compute_order_status(totals).drop("restated").schema
    keys = ["order_number"]
    statuses = UpsertTable(
        warehouse, "gold", "order_status", schema, keys, only_if_restated=["line_count"]
    )
    for_each_update(
        warehouse,
        "order_status",
        totals,
        lambda batch_df, batch_id: statuses.write(
            _compute_order_status(batch_df), batch_id
        ),
    )
    return statuses


def _compute_order_status(batch_df: DataFrame) -> DataFrame:
    """Compute each order's status from its summary row (null ``statement``) and its updated statement rows."""
    order_timestamps = F.max(
        F.when(F.isnull("statement"), F.struct("shipped", "unshipped"))
    )
    return (
        batch_df.groupBy("order_number")
        .agg(
            order_timestamps.alias("times"),
            F.max(F.struct("statement", "lines")).alias("newest"),
        )
        .selectExpr(
            "*", "times.*", "array_union(times.shipped, times.unshipped) AS stated"
        )
        .selectExpr(
            "order_number",
            "bigint(size(stated)) AS statements",
            "array_min(stated) AS first_ts",
            "array_max(stated) AS last_ts",
            "newest.lines AS line_count",
            """CASE WHEN NOT array_contains(unshipped, last_ts) THEN 'shipped'
                    WHEN NOT array_contains(shipped, last_ts) THEN 'open' ELSE 'partial' END AS order_status""",
            "array_min(array_except(shipped, unshipped)) AS shipped_ts",
            "newest.statement = last_ts AS restated",
        )
    )


def upsert_daily_revenue(warehouse: Warehouse, deliveries: DataFrame) -> UpsertTable:
    """Upsert line count, order count and revenue per order date, using only the latest statement of each order.

    The state of an order holds its statements' contributions to each date, tagged with the batch timestamp. Each batch
    retracts its orders' previous contributions and adds their current ones. These deltas are applied to the totals
    written by the previous batch, one row per date, so replays are idempotent. A date with no remaining lines is kept
    with zero totals.
    """
    configure_worker_pythonpath(warehouse.spark)
    line_exprs = (
        "unix_micros(delivered_ts) AS micros",
        "order_date",
        "1L AS lines",
        "zeroifnull(sls_sales) AS amount",
    )
    lines = _order_lines(deliveries).selectExpr("order_number", *line_exprs)
    deltas = _compute_daily_deltas(lines.mapInArrow(_preaggregate_lines, lines.schema))
    daily_totals = UpsertTable(
        warehouse,
        "gold",
        "daily_revenue",
        StructType.fromDDL(_DAILY_TOTALS_SCHEMA),
        ["order_date"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums = [F.sum(name).alias(name) for name in batch_df.columns[1:]]
        daily_totals.write(
            eager_checkpoint(
                batch_df.union(daily_totals.batch(batch_id - 1))
                .groupBy("order_date")
                .agg(*sums)
            ),
            batch_id,
        )

    for_each_update(warehouse, "daily_revenue", deltas, process_batch)
    return daily_totals


def _preaggregate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate lines before the shuffle, so a very large order does not send every line to a single task."""
    for batch in batches:
        keys, measures = batch.schema.names[:3], batch.schema.names[3:]
        aggregated = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in measures])
        )
        yield from aggregated.rename_columns(batch.schema.names).cast(
            batch.schema
        ).to_batches()


def _compute_daily_deltas(sums: DataFrame) -> DataFrame:
    """Return the retractions and additions that each order in a batch applies to the daily totals."""
    # In a streaming query this is the batch timestamp, which is stable across replays.
    batch_ts = F.current_timestamp()
    parts = F.collect_list(
        F.struct("batch", "micros", "order_date", "lines", "amount")
    ).alias("parts")
    orders = (
        sums.withColumn("batch", batch_ts)
        .groupBy("order_number")
        .agg(parts, F.max("micros").alias("latest"))
    )
    previous_parts = F.filter("parts", lambda part: part["batch"] != batch_ts)
    orders = with_computed(
        orders,
        earlier=previous_parts,
        latest_before=F.array_max(previous_parts["micros"]),
    )
    return orders.select(
        F.inline(
            F.concat(
                _totals("earlier", "latest_before", -1), _totals("parts", "latest", 1)
            )
        )
    )


def _totals(parts_col: str, micros_col: str, sign: int) -> Column:
    """Return the line counts, amounts and one order per date for the statement at ``micros_col``, times ``sign``."""
    statement_parts = F.filter(
        parts_col, lambda part: part["micros"] == F.col(micros_col)
    )
    zero = F.lit(0)
    line_totals = F.transform(
        statement_parts,
        lambda part: F.struct(
            part.order_date, sign * part.lines, zero, sign * part.amount
        ),
    )
    order_counts = F.transform(
        F.array_distinct(statement_parts["order_date"]),
        lambda day: F.struct(day, zero, F.lit(sign), zero),
    )
    return F.concat(
        *(
            totals.cast(f"array<struct<{_DAILY_TOTALS_SCHEMA}>>")
            for totals in (line_totals, order_counts)
        )
    )
