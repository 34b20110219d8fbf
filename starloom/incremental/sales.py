"""Sales deliveries. A delivery is a full snapshot of an order, so it replaces all stored lines for that order.

The stored tables are partitioned by order month, and only the affected partitions are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.money import total
from starloom.incremental.quarantine import quarantine_keyless
from starloom.operators.joins import broadcast_or_hashed, lookup
from starloom.plans.cleansing import cleanse_sales
from starloom.plans.silver import with_load_timestamp
from starloom.schemas import (
    LOAD_TIMESTAMP_COLUMN,
    SALES,
    SALES_DELIVERIES,
    SILVER_SCHEMAS,
)
from starloom.sources.scratch import eager_checkpoint, written
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def _get_latest_order_lines(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the cleansed lines of each order's latest delivery, unless a newer version is already stored."""
    version_key = ["sls_ord_num", "delivered_ts"]
    versions = (
        deliveries.select(*version_key).union(existing.select(*version_key)).dropna()
    )
    latest = versions.groupBy("sls_ord_num").agg(
        F.max("delivered_ts").alias("delivered_ts")
    )
    return _with_order_month(
        cleanse_sales(lookup(deliveries, latest, version_key, "semi"))
    )


def _with_order_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("order_month", F.trunc("sls_order_dt", "month"))


def _with_delivery_defaults(sales: DataFrame) -> DataFrame:
    return _with_order_month(sales).withColumn(
        "delivered_ts", F.lit(None).cast("timestamp")
    )


class CurrentSales:
    """The silver sales table in the layout used for incremental merges between full loads.

    It has two extra columns: ``delivered_ts``, which is null for lines from the extract, and ``order_month``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = StructType(
            [
                *SILVER_SCHEMAS[SALES],
                *StructType.fromDDL("delivered_ts timestamp, order_month date"),
            ]
        )
        self._warehouse = warehouse
        self.table: Table = warehouse.table(
            "silver", SALES, schema, partition_by="order_month"
        )

    def start_from(self, sales: DataFrame, deliveries: DataFrame | None = None) -> None:
        """Overwrite the table with an extract's cleansed lines, preserving their load timestamp if present.

        Raw ``deliveries`` are merged as in :meth:`apply`, but before the write, so no partition is written twice.
        """
        lines = _with_delivery_defaults(
            sales
            if LOAD_TIMESTAMP_COLUMN in sales.columns
            else with_load_timestamp(sales)
        )
        if deliveries is not None:
            updates = self._statements(deliveries, lines)
            updated_orders = broadcast_or_hashed(
                updates.select("sls_ord_num").distinct()
            )
            lines = lookup(lines, updated_orders, ["sls_ord_num"], "anti").unionByName(
                updates.select(*lines.columns)
            )
        self.table.replace(lines)

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert each order in the raw ``deliveries``. Lines with a null order number are quarantined."""
        self.table.merge(
            self._statements(deliveries, self.table.read_for_update()), ["sls_ord_num"]
        )

    def _statements(self, deliveries: DataFrame, existing: DataFrame) -> DataFrame:
        quarantine_keyless(self._warehouse, SALES_DELIVERIES, deliveries, "sls_ord_num")
        return with_load_timestamp(
            written(_get_latest_order_lines(deliveries, existing))
        )


class MonthlySales:
    """Line count and revenue per order month, with per-order subtotals so that an order can be restated."""

    def __init__(self, warehouse: Warehouse) -> None:
        totals_ddl = "order_month date, line_count bigint, amount bigint"
        order_schema = StructType.fromDDL(
            f"sls_ord_num string, delivered_ts timestamp, {totals_ddl}"
        )
        self.table: Table = warehouse.table(
            "gold", "monthly_sales", StructType.fromDDL(totals_ddl)
        )
        self._orders = warehouse.table(
            "gold", "monthly_sales_by_order", order_schema, partition_by="order_month"
        )

    def start_from(self, sales: DataFrame) -> None:
        """Rebuild the per-order subtotals and the monthly summary from an extract's cleansed lines."""
        self._orders.replace(self._contributions(_with_delivery_defaults(sales)))
        self.table.replace(self._totals(self._orders.read()))

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert subtotals for the orders in the raw ``deliveries`` and recompute the affected months."""
        updates = _get_latest_order_lines(deliveries, self._orders.read_for_update())
        merged, months = self._orders.prepare_merge(
            eager_checkpoint(self._contributions(updates)), ["sls_ord_num"]
        )
        unchanged = self.table.read_for_update().filter(
            ~self._orders.in_partitions(months)
        )
        # Write the summary first: until the orders are rewritten, a rerun computes the same months and totals.
        self.table.rewrite(unchanged.unionByName(self._totals(merged)))
        self._orders.rewrite(merged, months)

    @staticmethod
    def _contributions(lines: DataFrame) -> DataFrame:
        by_order = lines.groupBy("sls_ord_num", "delivered_ts", "order_month")
        return by_order.agg(
            F.count("*").alias("line_count"), total("sls_sales").alias("amount")
        )

    @staticmethod
    def _totals(order_totals: DataFrame) -> DataFrame:
        return order_totals.groupBy("order_month").agg(
            *(F.sum(name).alias(name) for name in ("line_count", "amount"))
        )


def compare_monthly_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the monthly summary, flagging months that differ as ``restated``."""
    snapshots = before.withColumn("side", F.lit("before")).union(
        after.withColumn("side", F.lit("after"))
    )
    measures = [
        total(F.when(F.col("side") == side, F.col(column))).alias(f"{label}_{side}")
        for label, column in (("lines", "line_count"), ("amount", "amount"))
        for side in ("before", "after")
    ]
    is_restated = F.expr("lines_before != lines_after OR amount_before != amount_after")
    return (
        snapshots.groupBy("order_month")
        .agg(*measures)
        .withColumn("restated", is_restated)
    )
