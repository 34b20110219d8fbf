"""Revenue reports by category, country, period and customer demographics.

Star schema reports weight each sales line by its row count in the fact table, so they match direct queries on it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.codes import null_to_unknown
from starloom.functions.dates import age_in_years, month_index
from starloom.functions.money import total
from starloom.operators.joins import lookup
from starloom.plans.gold import product_members, build_weighted_fact
from starloom.plans.silver import Layer
from starloom.schemas import SALES

# Inclusive age range of each band; ages outside these ranges are treated as implausible.
AGE_BANDS = {
    "under 30": (0, 29),
    "30-44": (30, 44),
    "45-59": (45, 59),
    "60+": (60, 110),
}

_YOY_COLUMNS = ("revenue", "units", "prior_revenue", "prior_units")


def weighted_sum(column: str) -> Column:
    """Return an aggregate expression that sums a fact column weighted by ``copies``."""
    return total(F.col(column) * F.col("copies"))


def aggregate_by_category_year(silver: Layer) -> DataFrame:
    """Aggregate lines, orders, revenue and units by category and order year. Unknown categories and years are null."""
    return (
        build_weighted_fact(silver(SALES), silver, "category")
        .groupBy("category", F.year("sls_order_dt").alias("order_year"))
        .agg(
            F.sum("copies").alias("line_count"),
            F.count_distinct("sls_ord_num").alias("order_count"),
            weighted_sum("sls_sales").alias("revenue"),
            weighted_sum("sls_quantity").alias("units"),
        )
    )


def compute_price_volume_mix(silver: Layer) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume and mix effects.

    Products that sold units in only one of the two years make up ``gained_revenue`` and ``lost_revenue``. For the
    rest, the ratio of current to prior revenue is the product of three factors: price change, change in units sold,
    and the mix shift towards higher-priced products. Each sales line with an order date is counted once.
    """
    sales = silver(SALES).dropna(subset="sls_order_dt")
    categories = (
        product_members(sales.sparkSession, silver)
        .groupBy("product_number")
        .agg(F.min("category"))
    )
    yoy_sales = (
        sales.groupBy("sls_prd_key", F.year("sls_order_dt").alias("year"))
        .agg(
            total("sls_sales").alias("sold"),
            total(F.abs("sls_quantity")).alias("units"),
        )
        .selectExpr(
            "sls_prd_key",
            "stack(2, year, sold, units, 0L, 0L, year + 1, 0L, 0L, sold, units)",
        )
        .toDF("sls_prd_key", "order_year", *_YOY_COLUMNS)
        .groupBy("sls_prd_key", "order_year")
        .agg(*(F.sum(name).alias(name) for name in _YOY_COLUMNS))
    )
    revenue, units, prior_revenue, prior_units = map(F.col, _YOY_COLUMNS)
    is_continuing = (units > 0) & (prior_units > 0)

    def sum_continuing(measure: Column) -> Column:
        return F.sum(F.when(is_continuing, measure))

    revenue_at_prior_prices = sum_continuing(
        units * F.try_divide(prior_revenue, prior_units)
    )
    volume_factor = F.try_divide(sum_continuing(units), sum_continuing(prior_units))
    return (
        lookup(yoy_sales, categories.toDF("sls_prd_key", "category"), ["sls_prd_key"])
        .groupBy("category", "order_year")
        .agg(
            F.sum(revenue).alias("revenue"),
            F.sum(prior_revenue).alias("prior_revenue"),
            total(F.when(~is_continuing, revenue)).alias("gained_revenue"),
            total(F.when(~is_continuing, prior_revenue)).alias("lost_revenue"),
            F.try_divide(sum_continuing(revenue), revenue_at_prior_prices).alias(
                "price_factor"
            ),
            volume_factor.alias("volume_factor"),
            F.try_divide(
                revenue_at_prior_prices, sum_continuing(prior_revenue) * volume_factor
            ).alias("mix_factor"),
        )
    )


def cube(silver: Layer) -> DataFrame:
    """Aggregate lines, revenue and exact distinct buyers for all grouping sets of country, category and year.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions (country = 4, category = 2, year = 1). Lines
    are pre-aggregated to one row per customer and dimension combination before the cube expands them eightfold.
    """
    dimension_cols = ["country", "category", "order_year"]
    return (
        build_weighted_fact(silver(SALES), silver, "customer_id", "country", "category")
        .withColumn("order_year", F.year("sls_order_dt"))
        .groupBy(*dimension_cols, "customer_id")
        .agg(
            F.sum("copies").alias("line_count"),
            weighted_sum("sls_sales").alias("revenue"),
        )
        .cube(*dimension_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .select("rolled_up", *dimension_cols, "line_count", "revenue", "buyers")
    )


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue and orders, year-to-date revenue, a three-month moving average and year-over-year growth.

    Months without sales count as 0. The windows run over one row per month.
    """
    month_window = Window.orderBy(month_index(F.col("order_month")))
    prior_year_revenue = F.sum("revenue").over(month_window.rangeBetween(-12, -12))
    return (
        sales.dropna(subset="sls_order_dt")
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            total("sls_sales").alias("revenue"),
            F.count_distinct("sls_ord_num").alias("order_count"),
        )
        .withColumns(
            {
                "ytd_revenue": F.sum("revenue").over(
                    month_window.partitionBy(F.year("order_month"))
                ),
                "moving_average": F.sum("revenue").over(
                    month_window.rangeBetween(-2, 0)
                )
                / 3,
                "yoy_growth": F.try_divide(
                    F.col("revenue") - prior_year_revenue, prior_year_revenue
                ),
            }
        )
    )


def aggregate_by_demographics(silver: Layer) -> DataFrame:
    """Lines, buyers and revenue of known customers by age at purchase, gender, marital status and product line."""
    fact = build_weighted_fact(
        silver(SALES),
        silver,
        "customer_id",
        "gender",
        "marital_status",
        "birthdate",
        "product_line",
    )
    band_exprs = [
        F.when(F.col("age").between(*age_range), band)
        for band, age_range in AGE_BANDS.items()
    ]
    return (
        fact.dropna(subset="customer_id")
        .withColumn("age", age_in_years(F.col("birthdate"), F.col("sls_order_dt")))
        .withColumns(
            {
                "age_band": null_to_unknown(F.coalesce(*band_exprs)),
                "product_line": null_to_unknown("product_line"),
            }
        )
        .groupBy("age_band", "gender", "marital_status", "product_line")
        .agg(
            F.sum("copies").alias("line_count"),
            F.count_distinct("customer_id").alias("buyers"),
            weighted_sum("sls_sales").alias("revenue"),
        )
    )
