"""Predict customer churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.models.logistic import fit_logistic_regression
from starloom.reports.customers import get_customer_purchases
from starloom.sources.scratch import written

# A customer is considered active if they ordered within this many days.
RECENT_DAYS = 365


def predict_churn(sales: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    """Return the churn probability and actual outcome for each customer active at ``cutoff``.

    Churn means placing no orders for ``horizon_days``. The model is trained on two earlier snapshots whose outcomes
    were known by the cutoff: the latest such date, and the latest at the same time of year.
    """
    lookback_years = -(-horizon_days // 365)
    day_offsets = sorted({0, horizon_days, 365 * lookback_years})
    snapshots = written(
        _build_snapshots(
            sales, [cutoff - timedelta(days) for days in day_offsets], horizon_days
        )
    )
    is_current = F.col("as_of") == date_literal(cutoff)
    features = [
        F.sqrt(F.col("recency_days") / 100),
        F.ln("recent_days"),
        F.ln("buying_days"),
        F.log1p(F.col("tenure_days") / 100),
    ]
    score = fit_logistic_regression(
        snapshots.filter(~is_current), features, F.col("churned")
    )
    return snapshots.filter(is_current).select(
        "customer_id", "recency_days", "churned", score.alias("churn_score")
    )


def _build_snapshots(
    sales: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and churn labels for the customers active on each of ``as_of_dates``."""
    order_age = F.datediff("as_of", "sls_order_dt")
    prior_order_age = F.when(order_age > 0, order_age)
    return (
        get_customer_purchases(sales)
        .select("customer_id", "sls_order_dt")
        .distinct()
        .withColumn("as_of", F.explode(F.array(*map(date_literal, as_of_dates))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(prior_order_age).alias("recency_days"),
            F.max(prior_order_age).alias("tenure_days"),
            F.count(prior_order_age).alias("buying_days"),
            F.count_if(prior_order_age <= RECENT_DAYS).alias("recent_days"),
            (F.count_if(order_age.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        .filter("recent_days > 0")
    )
