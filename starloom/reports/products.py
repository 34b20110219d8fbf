"""Product reports: best sellers, margins and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.codes import null_to_unknown
from starloom.functions.money import total
from starloom.operators.joins import as_of_join, lookup
from starloom.operators.ordering import with_running_aggregates
from starloom.operators.projection import project
from starloom.plans.gold import build_weighted_fact
from starloom.plans.silver import Layer
from starloom.reports.revenue import weighted_sum
from starloom.schemas import SALES
from starloom.sources.scratch import written

# A product is in a class if higher-ranked products make up less than this percentage of total revenue; the rest are C.
ABC_THRESHOLD_PERCENTS = {"A": 80, "B": 95}


def rank_best_sellers(silver: Layer, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue in each country and category, with their share of its revenue."""
    market_cols = ["country", "category"]
    product_revenue = written(
        build_weighted_fact(silver(SALES), silver, *market_cols, "product_number")
        .dropna(subset="product_number")
        .groupBy(
            *(null_to_unknown(name).alias(name) for name in market_cols),
            "product_number"
        )
        .agg(weighted_sum("sls_sales").alias("revenue"))
    )
    # Filtering directly on the rank lets Spark keep only the top N rows per group in each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*market_cols).orderBy(F.desc("revenue"), "product_number")
    )
    top_products = product_revenue.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= top_n
    )
    market_totals = product_revenue.groupBy(*market_cols).agg(
        F.sum("revenue").alias("market_revenue")
    )
    share = F.try_divide("revenue", "market_revenue").alias("share")
    return top_products.join(market_totals, market_cols).select(
        *market_cols, "sales_rank", "product_number", "revenue", share
    )


def compute_current_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales, buyers and margin at current cost for every product dimension row, including unsold products."""
    product_sales = sales.groupBy(F.col("sls_prd_key").alias("product_number")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("sls_cust_id").alias("buyers"),
        total("sls_sales").alias("revenue"),
        total(F.abs("sls_quantity")).alias("units"),
        F.max("sls_order_dt").alias("last_order_date"),
    )
    return (
        lookup(
            products.select("product_key", "product_number", "category", "cost"),
            product_sales,
            ["product_number"],
        )
        .fillna(0, ["line_count", "buyers", "revenue", "units"])
        .withColumn("margin", F.col("revenue") - F.col("cost") * F.col("units"))
        .withColumn("margin_rate", F.try_divide("margin", "revenue"))
    )


def compute_margins_at_order_date(
    sales: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Join each sales line to the silver product version as of its order date and compute the margin at that cost."""
    sales_lines = project(
        sales,
        {
            "sls_ord_num": "order_number",
            "sls_prd_key": "product_number",
            "sls_order_dt": "order_date",
            "sls_quantity": "quantity",
            "sls_sales": "sales_amount",
        },
    )
    costs = project(
        product_versions,
        {
            "prd_key": "product_number",
            "prd_id": "product_id",
            "prd_start_dt": "version_start",
            "prd_cost": "unit_cost",
        },
    )
    return as_of_join(
        sales_lines, costs, "product_number", "order_date", "version_start"
    ).selectExpr(
        *sales_lines.columns,
        *costs.columns[1:],
        "sales_amount - unit_cost * abs(quantity) AS margin"
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them by the cumulative revenue share of higher-ranked ones."""
    product_revenue = written(
        sales.dropna(subset="sls_prd_key")
        .groupBy(F.col("sls_prd_key").alias("product_number"))
        .agg(F.sum("sls_sales").alias("revenue"))
        .filter("revenue > 0")
        .withColumns({"falling": -F.col("revenue"), "products": F.lit(1)})
    )
    ranked = with_running_aggregates(
        product_revenue, [], ["falling", "product_number"], sums=["revenue", "products"]
    )
    revenue_before, revenue_total = (
        F.col(name).cast("decimal(20, 0)")
        for name in ("revenue_before", "revenue_total")
    )
    class_exprs = [
        F.when(revenue_before * 100 < revenue_total * percent, name)
        for name, percent in ABC_THRESHOLD_PERCENTS.items()
    ]
    return ranked.select(
        "product_number",
        "revenue",
        (F.col("products_before") + 1).alias("sales_rank"),
        F.expr("(revenue_before + revenue) / revenue_total").alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )
