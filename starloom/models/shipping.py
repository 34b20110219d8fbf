"""Predict which orders will ship after their due date."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import null_to_unknown
from starloom.functions.dates import date_literal
from starloom.models.logistic import fit_logistic_regression
from starloom.operators.joins import broadcast_if_small, lookup
from starloom.plans.silver import Layer
from starloom.schemas import CUSTOMERS, LOCATIONS, SALES
from starloom.sources.scratch import written

# Pseudo-count that smooths each country's late rate towards the global rate, so rare spellings stay close to it.
PRIOR_ORDERS = 20


def predict_late_shipments(silver: Layer, cutoff: date) -> DataFrame:
    """Return the late-shipment probability and actual outcome for orders placed on or after ``cutoff``.

    Orders without a due date are excluded. The features are lead time, order size, seasonality and the historical late
    rate of the customer's country. The model is trained on shipments made before the cutoff.
    """
    cutoff_lit = date_literal(cutoff)
    orders = written(_orders(silver, cutoff))
    train_df = orders.filter(
        (F.col("order_date") < cutoff_lit) & F.isnotnull("known_late")
    )
    global_rate = train_df.agg(
        (F.count_if("known_late") + 0.5) / (F.count("*") + 1)
    ).first()[0]
    smoothed_rate = (F.count_if("known_late") + PRIOR_ORDERS * global_rate) / (
        F.count("*") + PRIOR_ORDERS
    )
    rates_by_country = broadcast_if_small(
        train_df.groupBy("country").agg(smoothed_rate.alias("country_share"))
    )

    country_rate = F.coalesce("country_share", F.lit(global_rate))
    lead_days = F.datediff("due_date", "order_date")
    month_angle = F.month("order_date") * (math.tau / 12)
    features = [
        F.ln(country_rate / (1 - country_rate)),
        2 * F.sign(lead_days) * F.log1p(F.abs(lead_days)),
        F.ln("lines"),
        F.sin(month_angle),
        F.cos(month_angle),
    ]
    score = fit_logistic_regression(
        lookup(train_df, rates_by_country, ["country"]), features, F.col("known_late")
    )
    scoring_df = lookup(
        orders.filter(F.col("order_date") >= cutoff_lit), rates_by_country, ["country"]
    )
    return scoring_df.select(
        "order_number", "order_date", "was_late", score.alias("late_score")
    )


def _orders(silver: Layer, cutoff: date) -> DataFrame:
    """Return one row per order with a due date. ``known_late`` is ``was_late`` as of the day before the cutoff."""
    due_date = F.min("sls_due_dt")
    ship_date = F.col("sls_ship_dt")
    orders = (
        silver(SALES)
        .dropna(subset="sls_ord_num")
        .groupBy(F.col("sls_ord_num").alias("order_number"))
        .agg(
            F.min("sls_order_dt").alias("order_date"),
            due_date.alias("due_date"),
            (F.max(ship_date) > due_date).alias("was_late"),
            (
                F.max(F.when(ship_date < date_literal(cutoff), ship_date)) > due_date
            ).alias("known_late"),
            F.count("*").alias("lines"),
            F.max("sls_cust_id").alias("cst_id"),
        )
        .dropna(subset=["order_date", "due_date"])
    )
    countries = (
        silver(LOCATIONS).groupBy("cid").agg(F.min(F.upper("cntry")).alias("country"))
    )
    customers = broadcast_if_small(
        lookup(silver(CUSTOMERS), countries, {"cst_key": "cid"}).select(
            "cst_id", "country"
        )
    )
    return (
        lookup(orders, customers, ["cst_id"])
        .withColumn("country", null_to_unknown("country"))
        .drop("cst_id")
    )
