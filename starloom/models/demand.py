"""Forecast demand and estimate price elasticity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.functions.money import total
from starloom.operators.joins import broadcast_if_small, lookup

# Lookback window for the baseline demand level. A year is 52 weeks here, so that weekdays align.
LEVEL_DAYS, YEAR_DAYS = 28, 364
# Pseudo-count of order lines added to both sides of an estimated ratio, shrinking it towards 1 on sparse history.
PRIOR_LINES = 30
# Coefficients below this magnitude are treated as floating-point noise.
EPSILON = 1e-9


def forecast_category_demand(
    sales: DataFrame, products: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily order line counts per category for ``horizon_days`` from ``start_date``.

    The forecast uses only data before ``start_date``. It multiplies the recent daily mean by a day-of-week factor from
    the past year and a seasonal factor, the change between the same weeks in earlier years. A product in several
    categories is assigned to the first alphabetically.
    """
    categories = (
        products.dropna(subset="category")
        .groupBy("product_number")
        .agg(F.min("category").alias("category"))
    )
    daily = (
        lookup(
            sales,
            broadcast_if_small(categories),
            {"sls_prd_key": "product_number"},
            "inner",
        )
        .groupBy(
            "category",
            F.datediff("sls_order_dt", date_literal(start_date)).alias("day"),
        )
        .count()
        .filter(F.col("day") < horizon_days)
    )
    day = F.col("day")
    day_of_year = F.pmod(day, F.lit(YEAR_DAYS))

    def count_lines(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    # One row per category and relative year; year 0 covers the lookback window and the forecast horizon.
    yearly = daily.groupBy(
        "category", F.floor((day + LEVEL_DAYS) / YEAR_DAYS).alias("year")
    ).agg(
        count_lines(day < 0).alias("history"),
        count_lines(day_of_year >= YEAR_DAYS - LEVEL_DAYS).alias("before"),
        count_lines(day_of_year < horizon_days).alias("after"),
        *(
            count_lines(day.between(-YEAR_DAYS, -1) & (day_of_year % 7 == n)).alias(
                f"weekday_{n}"
            )
            for n in range(7)
        ),
        F.collect_list(F.when(day >= 0, F.struct(day, "count"))).alias("actual"),
    )
    is_comparable = (F.col("year") < 0) & (F.col("before") > 0)
    horizon_lines, baseline_lines = (
        total(F.when(is_comparable, F.col(name))) for name in ("after", "before")
    )
    weekday_counts = [F.sum(f"weekday_{n}") + PRIOR_LINES for n in range(7)]
    return (
        yearly.groupBy("category")
        .agg(
            F.sum("history").alias("history"),
            (total(F.when(F.col("year") == 0, F.col("before"))) / LEVEL_DAYS).alias(
                "level"
            ),
            (
                (horizon_lines * LEVEL_DAYS / horizon_days + PRIOR_LINES)
                / (baseline_lines + PRIOR_LINES)
            ).alias("season"),
            F.array(
                *(7 * count / sum(weekday_counts) for count in weekday_counts)
            ).alias("weekdays"),
            F.map_from_entries(F.flatten(F.collect_list("actual"))).alias("actual"),
        )
        .filter("history > 0")
        .withColumn("day", F.explode(F.lit(list(range(horizon_days)))))
        .select(
            "category",
            F.date_add(date_literal(start_date), day).alias("forecast_date"),
            F.zeroifnull(F.try_element_at("actual", day)).alias("actual_lines"),
            (F.col("level") * F.col("season") * F.get("weekdays", day % 7)).alias(
                "forecast_lines"
            ),
        )
    )


def estimate_price_elasticities(raw_sales: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product. Expects raw, uncleaned order lines.

    A product needs at least ``min_lines`` lines with a positive price and quantity, and at least two distinct prices.
    """
    log_quantity = F.ln("sls_quantity")
    log_price = F.ln("sls_price")
    slope = F.when(F.min("sls_quantity") == F.max("sls_quantity"), 0.0).otherwise(
        F.regr_slope(log_quantity, log_price)
    )
    coefficients = {
        "elasticity": slope,
        "intercept": F.avg(log_quantity) - slope * F.avg(log_price),
    }
    return (
        raw_sales.filter(
            "sls_prd_key IS NOT NULL AND sls_price > 0 AND sls_quantity > 0"
        )
        .groupBy(F.col("sls_prd_key").alias("product_number"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("sls_price").alias("price_count"),
            *(
                F.when(F.abs(value) < EPSILON, 0.0).otherwise(value).alias(name)
                for name, value in coefficients.items()
            ),
        )
        .filter((F.col("line_count") >= min_lines) & (F.col("price_count") > 1))
    )
