"""Approximate and sampling queries over a data directory. All writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.estimates import sketches
from starloom.estimates.sampling import store_customer_sample
from starloom.plans.extracts import Extracts
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from starloom.sources.warehouse import Warehouse


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per month, per year and overall from stored monthly sketches."""
    monthly_df = sketches.monthly_sketches(Extracts(spark, data_dir).silver(SALES))
    return sketches.estimate_period_counts(
        Warehouse.scratch(spark).store("gold", "monthly_sketches", monthly_df).read()
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of order value per year."""
    return sketches.order_value_quantiles(Extracts(spark, data_dir).silver(SALES))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys that appear in at least 1% of sales lines and can cause join skew."""
    key_columns = {"customer": "sls_cust_id", "product": "sls_prd_key"}
    return sketches.find_heavy_hitters(
        Extracts(spark, data_dir).raw(SALES), key_columns
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer number overlap between the CRM and the two ERP feeds without joining them."""
    extracts = Extracts(spark, data_dir)
    return sketches.estimate_key_overlaps(
        {
            "crm": extracts.raw(CUSTOMERS).select("cst_key"),
            "demographics": extracts.silver(DEMOGRAPHICS).select("cid"),
            "locations": extracts.silver(LOCATIONS).select("cid"),
        }
    )


def sample_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic 10% sample of customers with all their sales, and return row counts per customer."""
    return store_customer_sample(
        Warehouse.scratch(spark), Extracts(spark, data_dir).raw
    )
