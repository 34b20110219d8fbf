"""Distinct counts, quantiles and heavy hitters computed from bounded-size sketches."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.operators.projection import labelled_union

# Each HyperLogLog sketch has 2 ** SKETCH_BITS buckets, giving a standard error of about 0.6%.
SKETCH_BITS = 15


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate cleansed ``sales`` by month into a line count and HyperLogLog sketches of buyers and orders."""
    by_month = sales.dropna(subset="sls_order_dt").groupBy(
        F.trunc("sls_order_dt", "month").alias("order_month")
    )
    return by_month.agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("sls_cust_id", SKETCH_BITS).alias("buyers"),
        F.hll_sketch_agg(_hash_for_sketch("sls_ord_num"), SKETCH_BITS).alias("orders"),
    )


def _hash_for_sketch(col_name: str) -> Column:
    """Hash non-null strings. Sketches would otherwise skip empty strings, which are valid keys."""
    return F.when(F.isnotnull(col_name), F.xxhash64(col_name))


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_sketches` into line counts and buyer and order estimates per month, year and overall."""
    month = F.col("order_month").cast("string")
    periods = F.array(F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def estimate_key_overlaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the individual, union and intersection cardinalities for each pair of single-column string key tables."""
    keys = labelled_union(
        "source", {name: df.toDF("key") for name, df in sources.items()}
    )
    sketches = keys.groupBy("source").agg(
        F.hll_sketch_agg(_hash_for_sketch("key"), SKETCH_BITS).alias("sketch")
    )

    def estimate_cardinality(*names: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("source").isin(*names), F.col("sketch")))
        )

    pairs = [
        F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            estimate_cardinality(a).alias("keys_a"),
            estimate_cardinality(b).alias("keys_b"),
            estimate_cardinality(a, b).alias("keys_either"),
        )
        for a, b in combinations(sorted(sources), 2)
    ]
    overlap = F.expr(
        "greatest(0, least(keys_a + keys_b - keys_either, keys_a, keys_b))"
    )
    return (
        sketches.agg(F.array(*pairs).alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn("keys_both", overlap)
    )


def order_value_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate order value percentiles by year of earliest order date. Rank error is at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        sales.dropna(subset="sls_ord_num")
        .groupBy("sls_ord_num")
        .agg(
            F.year(F.min("sls_order_dt")).alias("order_year"),
            total("sls_sales").alias("value"),
        )
        .dropna(subset="order_year")
        .groupBy("order_year")
        .agg(F.count("*").alias("order_count"), quantiles.alias("order_value"))
        .withColumn("percentile_no", F.lit(list(percentiles)))
        .select(
            "order_year",
            "order_count",
            F.inline(F.arrays_zip("percentile_no", "order_value")),
        )
        .select("order_year", "percentile_no", "order_count", "order_value")
    )


def find_heavy_hitters(
    df: DataFrame, key_columns: Mapping[str, str], min_support: float = 0.01
) -> DataFrame:
    """Find non-null values with a relative frequency of at least ``min_support`` in each labelled key column.

    The first pass finds candidates using ``2 / min_support`` counters per column, with no false negatives. The second
    pass counts only those candidates. This avoids shuffling every distinct key, and the reported counts are exact.
    """
    columns = list(key_columns.values())
    candidates = dict(zip(columns, df.freqItems(columns, min_support / 2).first()))
    key_structs = [
        F.struct(
            F.lit(label).alias("key_kind"),
            F.when(
                F.col(name).isin(candidates[name] or []), F.col(name).cast("string")
            ).alias("key_value"),
        )
        for label, name in key_columns.items()
    ]
    return (
        df.select(F.inline(F.array(*key_structs)))
        .groupBy("key_kind", "key_value")
        .agg(F.count("*").alias("line_estimate"))
        .withColumn(
            "total_lines", F.sum("line_estimate").over(Window.partitionBy("key_kind"))
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("line_estimate") / F.col("total_lines") >= min_support)
        )
    )
