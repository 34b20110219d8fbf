"""Queries that fit the models on a data directory. Each cutoff holds out enough data to observe actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.models.categories import predict_categories
from starloom.models.churn import predict_churn
from starloom.models.demand import forecast_category_demand, estimate_price_elasticities
from starloom.models.offers import recommend_products
from starloom.models.segments import assign_segments
from starloom.models.shipping import predict_late_shipments
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.gold import DIM_PRODUCTS, dimension, product_members
from starloom.reports.customers import compute_rfm_measures
from starloom.schemas import SALES
from starloom.sources.scratch import written

CATEGORY_CUTOFF = date(2024, 1, 1)
CHURN_CUTOFF = date(2024, 12, 1)
ORDER_CUTOFF = date(2025, 1, 1)
FORECAST_START = date(2025, 5, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchasing customer to one of five segments by recency, frequency and monetary value (RFM)."""
    return assign_segments(
        compute_rfm_measures(Extracts(spark, data_dir).silver(SALES), RUN_DATE)
    )


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 180-day churn probability and actual outcome for each recently active customer."""
    return predict_churn(Extracts(spark, data_dir).silver(SALES), CHURN_CUTOFF)


def late_shipment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-shipment probability and actual outcome for each new order."""
    return predict_late_shipments(Extracts(spark, data_dir).silver, ORDER_CUTOFF)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not bought yet, ranked by score."""
    return recommend_products(Extracts(spark, data_dir).silver(SALES), ORDER_CUTOFF)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order line counts per category over a four-week horizon."""
    silver = Extracts(spark, data_dir).silver
    return forecast_category_demand(
        silver(SALES), product_members(spark, silver), FORECAST_START
    )


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each new or uncategorised product, training on older products."""
    products = written(dimension(spark, DIM_PRODUCTS, Extracts(spark, data_dir).silver))
    is_training = (
        F.isnotnull("category") & (F.col("start_date") < date_literal(CATEGORY_CUTOFF))
    ).eqNullSafe(True)
    predictions = predict_categories(
        products.filter(is_training), products.filter(~is_training)
    )
    return predictions.select(
        "product_key", "product_number", "category", "predicted_category", "confidence"
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity: the percent change in quantity per 1% change in price."""
    return estimate_price_elasticities(Extracts(spark, data_dir).raw(SALES))
