"""Customer reports: purchase history, RFM scores, cohort retention and active buyers.

Sales lines are first aggregated to one row per customer and day or month, so the date range bounds the size of each
customer's window partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal, month_index
from starloom.functions.money import total
from starloom.operators.ordering import with_cumulative_counts
from starloom.operators.projection import project
from starloom.sources.scratch import written

RFM_MAX_SCORE = 5


def get_customer_purchases(sales: DataFrame) -> DataFrame:
    """Drop sales lines with a null ``sls_cust_id`` and rename the column to ``customer_id``."""
    return sales.dropna(subset="sls_cust_id").withColumnRenamed(
        "sls_cust_id", "customer_id"
    )


def _get_purchase_dates(sales: DataFrame) -> DataFrame:
    """Return each customer's distinct order dates, with a first-purchase flag and the days until the next purchase."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    order_dates = (
        get_customer_purchases(sales)
        .select("customer_id", F.col("sls_order_dt").alias("order_date"))
        .dropna()
        .distinct()
    )
    return order_dates.withColumns(
        {
            "is_first": F.row_number().over(customer_window) == 1,
            "pause": F.datediff(
                F.lead("order_date").over(customer_window), "order_date"
            ),
        }
    )


def summarize_purchase_history(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarize the purchase history of every silver customer, including those with no purchases.

    Reports order and product counts, revenue, first and last order dates, longest gap between orders and top product.
    """
    purchases = get_customer_purchases(sales)
    order_counts = purchases.groupBy("customer_id").agg(
        F.count_distinct("sls_ord_num").alias("order_count")
    )
    top_product = F.min(
        F.when(F.isnotnull("sls_prd_key"), F.struct(-F.col("revenue"), "sls_prd_key"))
    )
    product_stats = (
        purchases.groupBy("customer_id", "sls_prd_key")
        .agg(total("sls_sales").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.count("sls_prd_key").alias("product_count"),
            F.sum("revenue").alias("revenue"),
            top_product["sls_prd_key"].alias("top_product"),
        )
    )
    date_stats = (
        _get_purchase_dates(sales)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("pause").alias("longest_pause_days"),
        )
    )
    report = project(customers, {"cst_id": "customer_id", "cst_key": "customer_number"})
    for stats in (order_counts, product_stats, date_stats):
        report = report.join(stats, "customer_id", "left")
    measure_cols = ["order_count", "product_count", "revenue"]
    return report.fillna(0, measure_cols).select(
        "customer_id",
        "customer_number",
        *measure_cols,
        *date_stats.columns[1:],
        "top_product",
    )


def compute_rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency (days), frequency (orders) and monetary value from sales before ``as_of``."""
    return (
        get_customer_purchases(sales)
        .filter(F.col("sls_order_dt") < date_literal(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(as_of), F.max("sls_order_dt")).alias(
                "recency_days"
            ),
            F.count_distinct("sls_ord_num").alias("frequency"),
            total("sls_sales").alias("monetary"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each :func:`compute_rfm_measures` measure from 1 to 5 by the exact share of buyers ranked strictly lower.

    A score depends only on four quintile thresholds, so only the thresholds are collected to the driver.
    """
    rfm_measures = written(compute_rfm_measures(sales, as_of))
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    histogram = (
        rfm_measures.withColumns(rank_exprs)
        .unpivot([], list(rank_exprs), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        with_cumulative_counts(histogram, ["name"], "merit", "count")
        .groupBy(
            "name",
            F.expr(f"1 + {RFM_MAX_SCORE} * count_before DIV count_total").alias(
                "score"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    scores = dict.fromkeys(rank_exprs, F.lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = F.when(rank_exprs[name] >= threshold, score).otherwise(
            scores[name]
        )
    return rfm_measures.withColumns(scores)


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active buyers, retention and revenue by monthly cohort and months since first purchase."""
    months_since = month_index(F.col("order_month")) - month_index(
        F.col("cohort_month")
    )
    return (
        get_customer_purchases(sales)
        .dropna(subset="sls_order_dt")
        .groupBy("customer_id", F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(total("sls_sales").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_buyers",
            "retention",
            "revenue",
        )
    )


def active_buyers(
    sales: DataFrame, window_days: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Count new buyers on each order date, and exact distinct buyers in each rolling window ending on that date.

    A purchase keeps a buyer active until the window length elapses or they buy again, whichever is first. A buyer's
    intervals never overlap, so a running sum of starts and ends gives distinct counts without per-day sets of buyers.
    """
    intervals = (
        _get_purchase_dates(sales)
        .groupBy("order_date", F.least("pause", F.lit(max(window_days))).alias("pause"))
        .agg(F.count("*").alias("buyers"), F.count_if("is_first").alias("new_buyers"))
    )
    span = F.col("span")
    buyers = F.col("buyers")
    running_window = Window.orderBy("order_date")
    return (
        # A span of 0 marks the start of an interval.
        intervals.withColumn("span", F.explode(F.lit([0, *window_days])))
        .groupBy(F.date_add("order_date", F.least(span, "pause")).alias("order_date"))
        .agg(
            F.sum(F.when(span == 0, F.col("new_buyers"))).alias("new_buyers"),
            *(
                total(F.when(span == 0, buyers).when(span == days, -buyers)).alias(
                    f"buyers_{days}d"
                )
                for days in window_days
            ),
        )
        .withColumns(
            {
                f"buyers_{days}d": F.sum(f"buyers_{days}d").over(running_window)
                for days in window_days
            }
        )
        .dropna(subset="new_buyers")
    )
