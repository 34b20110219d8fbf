"""Shipping reports: lead times and open order backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.codes import null_to_unknown
from starloom.functions.dates import date_literal
from starloom.functions.money import total
from starloom.operators.ordering import histogram_percentile
from starloom.operators.projection import with_computed
from starloom.plans.cleansing import SALES_DATES, cleanse_sales
from starloom.plans.gold import build_weighted_fact
from starloom.plans.silver import Layer
from starloom.schemas import SALES


def summarize_shipping_times(silver: Layer) -> DataFrame:
    """Compute mean, exact median and 90th percentile days to ship, and the share of late lines, by country and month.

    Percentiles come from a histogram of days to ship, so the date range bounds the size of each window partition.
    """
    group_cols = ["country", "order_month"]
    days_to_ship = F.when(
        F.isnotnull("sls_due_dt"), F.datediff("sls_ship_dt", "sls_order_dt")
    )
    shipped_lines = with_computed(silver(SALES), days=days_to_ship).filter("days >= 0")
    group_window = Window.partitionBy(*group_cols)
    return (
        build_weighted_fact(shipped_lines, silver, "country")
        .groupBy(
            null_to_unknown("country").alias("country"),
            F.trunc("sls_order_dt", "month").alias("order_month"),
            "days",
        )
        .agg(
            F.sum("copies").alias("lines"),
            F.expr("sum(if(sls_ship_dt > sls_due_dt, copies, 0))").alias("late"),
        )
        .withColumn(
            "lines_before",
            F.sum("lines").over(group_window.orderBy("days")) - F.col("lines"),
        )
        .withColumn("lines_total", F.sum("lines").over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(days * lines) / sum(lines)").alias("mean_days"),
            histogram_percentile("days", "lines", 50).alias("median_days"),
            histogram_percentile("days", "lines", 90).alias("p90_days"),
            F.expr("sum(late) / sum(lines)").alias("late_share"),
        )
    )


def compute_daily_backlog(
    raw_sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily snapshots of open (ordered but unshipped) lines, overdue lines and open amount for a date range.

    Takes raw sales lines to distinguish a null ship date (still open) from a malformed one (unknown). Each line adds
    a positive delta on its order date and a negative one on its ship date, and a running sum gives the backlog.
    """
    start = date_literal(start_date)
    end = date_literal(end_date)
    intervals = (
        cleanse_sales(raw_sales.withColumn("unshipped", F.isnull("sls_ship_dt")))
        .groupBy("unshipped", *SALES_DATES)
        .agg(F.count("*").alias("lines"), total("sls_sales").alias("amount"))
        .filter(
            "sls_order_dt IS NOT NULL AND (unshipped OR sls_ship_dt > sls_order_dt)"
        )
    )
    overdue_date = F.when(
        F.isnotnull("sls_due_dt"),
        F.greatest("sls_order_dt", F.date_add("sls_due_dt", 1)),
    )
    is_overdue = F.col("unshipped") | (overdue_date < F.col("sls_ship_dt"))
    lines = F.col("lines")
    amount = F.col("amount")
    overdue_lines = F.when(is_overdue, F.col("lines")).otherwise(0)
    measure_cols = ["open_lines", "overdue_lines", "open_amount"]

    def build_event(day: Column, *deltas: Column | int) -> Column:
        fields = [
            F.lit(delta).cast("long").alias(name)
            for delta, name in zip(deltas, measure_cols)
        ]
        return F.struct(day.alias("day"), *fields)

    events = F.array(
        build_event(F.col("sls_order_dt"), lines, 0, amount),
        build_event(overdue_date, 0, overdue_lines, 0),
        build_event(F.col("sls_ship_dt"), -lines, -overdue_lines, -amount),
    )
    date_spine = raw_sales.sparkSession.range(1).select(
        F.explode(F.sequence(start, end)).alias("day")
    )
    return (
        intervals.select(F.inline(events))
        .filter(F.col("day") <= end)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(F.greatest("day", start).alias("snapshot_date"))
        .agg(*(total(name).alias(name) for name in measure_cols))
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("snapshot_date"))
                for name in measure_cols
            }
        )
    )
