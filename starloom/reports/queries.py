"""Entry points that run the business reports against a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.plans.gold import DIM_PRODUCTS, dimension
from starloom.reports import baskets, customers, products, revenue, shipping
from starloom.schemas import CUSTOMERS, PRODUCTS, SALES

FIRST_TRADING_DAY = date(2022, 1, 1)


def revenue_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and orders by product category and year."""
    return revenue.aggregate_by_category_year(Extracts(spark, data_dir).silver)


def revenue_price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume, mix and products gained or lost."""
    return revenue.compute_price_volume_mix(Extracts(spark, data_dir).silver)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct buyers by country, category and year, with all subtotals."""
    return revenue.cube(Extracts(spark, data_dir).silver)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a year-to-date total, moving average and year-over-year growth."""
    return revenue.compute_monthly_trend(Extracts(spark, data_dir).silver(SALES))


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and buyers by age at purchase, gender, marital status and product line."""
    return revenue.aggregate_by_demographics(Extracts(spark, data_dir).silver)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each country and category."""
    return products.rank_best_sellers(Extracts(spark, data_dir).silver)


def product_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and margin at current cost for every current product, including unsold products."""
    silver = Extracts(spark, data_dir).silver
    return products.compute_current_margins(
        silver(SALES), dimension(spark, DIM_PRODUCTS, silver)
    )


def sales_as_of_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line with the product version and cost as of its order date."""
    silver = Extracts(spark, data_dir).silver
    return products.compute_margins_at_order_date(silver(SALES), silver(PRODUCTS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.assign_abc_classes(Extracts(spark, data_dir).silver(SALES))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days to ship and the share of late lines by country and order month."""
    return shipping.summarize_shipping_times(Extracts(spark, data_dir).silver)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and overdue line counts for every trading day before the extract's run date."""
    return shipping.compute_daily_backlog(
        Extracts(spark, data_dir).raw(SALES),
        FIRST_TRADING_DAY,
        RUN_DATE - timedelta(days=1),
    )


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the purchase history of every known customer."""
    silver = Extracts(spark, data_dir).silver
    return customers.summarize_purchase_history(silver(CUSTOMERS), silver(SALES))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every buyer's recency, frequency and monetary value (RFM), each scored from 1 to 5."""
    return customers.compute_rfm_scores(
        Extracts(spark, data_dir).silver(SALES), RUN_DATE
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts of buyers grouped by first purchase month."""
    return customers.compute_cohort_retention(Extracts(spark, data_dir).silver(SALES))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers in the rolling 1-, 7-, 30- and 365-day windows ending on each order date."""
    return customers.active_buyers(Extracts(spark, data_dir).silver(SALES))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, for cross-selling."""
    return baskets.pairs(
        baskets.build_order_baskets(Extracts(spark, data_dir).raw(SALES))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products."""
    return baskets.bundles(
        baskets.build_order_baskets(Extracts(spark, data_dir).raw(SALES))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(
        baskets.build_order_baskets(Extracts(spark, data_dir).raw(SALES))
    )
