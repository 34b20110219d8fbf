"""Sales line checks: the revenue impact of repairs and joins, and issues that no cleansing rule fixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_int_date
from starloom.functions.money import total
from starloom.operators.joins import broadcast_if_small, lookup
from starloom.operators.ordering import with_cumulative_counts, histogram_percentile
from starloom.operators.projection import project
from starloom.plans.cleansing import SALES_DATES, cleanse_sales
from starloom.plans.gold import build_weighted_fact
from starloom.plans.silver import Layer
from starloom.sources.scratch import written

# Absolute tolerance for comparing a sales amount with quantity * price.
MONEY_TOLERANCE = 0.001


def _cleanse_with_raw_values(raw_df: DataFrame) -> DataFrame:
    return cleanse_sales(
        raw_df.withColumns(
            {"raw_sales": F.col("sls_sales"), "raw_price": F.col("sls_price")}
        )
    )


def _classify_repair(raw_col: str, cleansed_col: str) -> Column:
    return (
        F.when(F.col(raw_col).eqNullSafe(F.col(cleansed_col)), "kept")
        .when(F.isnull(raw_col), "filled")
        .when(F.isnull(cleansed_col), "nulled")
        .otherwise("changed")
    )


def summarize_repairs(raw_df: DataFrame) -> DataFrame:
    """Aggregate lines and revenue by amount and price repair action, and count the lines that remain inconsistent."""
    amount_diff = F.abs(F.col("sls_sales") - F.col("sls_quantity") * F.col("sls_price"))
    return (
        _cleanse_with_raw_values(raw_df)
        .groupBy(
            _classify_repair("raw_sales", "sls_sales").alias("sales_action"),
            _classify_repair("raw_price", "sls_price").alias("price_action"),
        )
        .agg(
            F.count("*").alias("line_count"),
            total("raw_sales").alias("raw_amount"),
            total("sls_sales").alias("silver_amount"),
            F.count_if(amount_diff > MONEY_TOLERANCE).alias("still_inconsistent"),
        )
    )


def reconcile_monthly_sales(raw_df: DataFrame, silver: Layer) -> DataFrame:
    """Reconcile lines and revenue per order month across layers, attributing differences to repairs or join fan-out."""
    lines = build_weighted_fact(
        _cleanse_with_raw_values(raw_df), silver, "customer_id", "product_number"
    )
    gold_amount = F.col("sls_sales") * F.col("copies")
    return (
        lines.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            F.count("*").alias("source_lines"),
            F.sum("copies").alias("gold_lines"),
            total("raw_sales").alias("bronze_amount"),
            total("sls_sales").alias("silver_amount"),
            total(gold_amount).alias("gold_amount"),
            total(
                F.when(
                    F.isnull("customer_id") | F.isnull("product_number"), gold_amount
                )
            ).alias("orphan_amount"),
        )
        .withColumn("repair_effect", F.col("silver_amount") - F.col("bronze_amount"))
        .withColumn("fanout_effect", F.col("gold_amount") - F.col("silver_amount"))
    )


def find_inconsistent_orders(raw_df: DataFrame) -> DataFrame:
    """Find orders with multiple customers or order dates, ship or due dates before the order date, or duplicate lines.

    Distinct customer and date counts are computed only for the few orders whose min and max values differ.
    """
    lines = raw_df.dropna(subset="sls_ord_num").withColumnRenamed(
        "sls_ord_num", "order_number"
    )
    parsed_lines = lines.withColumns(
        {name: parse_int_date(F.col(name)) for name in SALES_DATES}
    )
    duplicates = (
        lines.groupBy(*lines.columns)
        .count()
        .filter("count > 1")
        .selectExpr("order_number", "count - 1 AS extra")
    )
    distinct_cols = {"customer_count": "sls_cust_id", "date_count": "sls_order_dt"}
    has_conflict = F.expr(
        "min(sls_cust_id) < max(sls_cust_id) OR min(sls_order_dt) < max(sls_order_dt)"
    )
    invalid_orders = written(
        parsed_lines.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("order_number")
        .agg(
            F.count_if(F.isnull("extra")).alias("line_count"),
            *(
                F.least(F.count(column), F.lit(1)).alias(name)
                for name, column in distinct_cols.items()
            ),
            F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias(
                "early_ship_lines"
            ),
            F.count_if(F.col("sls_due_dt") < F.col("sls_order_dt")).alias(
                "early_due_lines"
            ),
            total("extra").alias("repeated_lines"),
            has_conflict.alias("disagrees"),
        )
        .filter("disagrees OR early_ship_lines + early_due_lines + repeated_lines > 0")
    )
    distinct_counts = (
        lookup(
            parsed_lines,
            broadcast_if_small(
                invalid_orders.filter("disagrees").select("order_number")
            ),
            ["order_number"],
            "semi",
        )
        .groupBy("order_number")
        .agg(
            F.struct(
                *(
                    F.count_distinct(column).alias(name)
                    for name, column in distinct_cols.items()
                )
            ).alias("exact")
        )
    )
    exact_count_cols = {
        name: F.coalesce(f"exact.{name}", name) for name in distinct_cols
    }
    return (
        invalid_orders.join(distinct_counts, "order_number", "left")
        .withColumns(exact_count_cols)
        .drop("exact", "disagrees")
    )


def find_price_outliers(
    raw_df: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's exact median price.

    Only products with at least ``min_lines`` positively priced lines are checked.
    """
    column_mapping = {
        "sls_ord_num": "order_number",
        "sls_prd_key": "product_number",
        "sls_price": "price",
    }
    lines = project(raw_df, column_mapping).filter(
        "product_number IS NOT NULL AND price > 0"
    )
    histogram = lines.groupBy("product_number", "price").count()
    medians = broadcast_if_small(
        with_cumulative_counts(histogram, ["product_number"], "price", "count")
        .filter(F.col("count_total") >= min_lines)
        .groupBy("product_number")
        .agg(histogram_percentile("price", "count", 50).alias("median_price"))
    )
    price = F.col("price")
    median = F.col("median_price")
    # try_multiply returns null on 64-bit overflow, so that comparison correctly flags no outlier.
    is_outlier = (price > F.try_multiply(median, F.lit(factor))) | (
        F.try_multiply(price, F.lit(factor)) < median
    )
    return lookup(
        lines, medians, ["product_number"], "inner", also=is_outlier
    ).withColumn("ratio", price / median)
