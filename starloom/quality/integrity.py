"""Integrity checks to run after a full load. They catch empty or partial tables that the audit log does not flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import repair_sales, total
from starloom.operators.projection import labelled_union
from starloom.plans import gold
from starloom.plans.silver import Layer, bronze_reader, silver_reader
from starloom.schemas import CUSTOMERS, SALES, SILVER_SCHEMAS
from starloom.sources.warehouse import Warehouse


def _compute_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    metrics_df = df.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return metrics_df.unpivot([], list(aggregates), "measure", "value")


def run_integrity_checks(warehouse: Warehouse, raw: Layer | None = None) -> DataFrame:
    """Reconcile each silver and gold relation against expected metrics from its upstream layer.

    Silver must match the raw row counts (distinct IDs for customers) and the repaired revenue of the raw sales. Each
    dimension must contain all its members, with unique surrogate keys whose maximum equals the row count. The fact
    table must match silver's line count and revenue after join fan-out, and each non-null foreign key must exist in
    its dimension. If provided, ``raw`` is read instead of the bronze tables.
    """
    raw, silver, row_count = (
        raw or bronze_reader(warehouse),
        silver_reader(warehouse),
        F.count("*"),
    )
    expected = {
        t: _compute_metrics(
            raw(t), rows=F.count_distinct("cst_id") if t == CUSTOMERS else row_count
        )
        for t in SILVER_SCHEMAS
    }
    actual = {
        table: _compute_metrics(silver(table), rows=row_count)
        for table in SILVER_SCHEMAS
    }
    repaired_amount = repair_sales(
        F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    )
    expected[SALES] = _compute_metrics(
        raw(SALES), rows=row_count, revenue=total(repaired_amount)
    )
    actual[SALES] = _compute_metrics(
        silver(SALES), rows=row_count, revenue=total("sls_sales")
    )

    weighted_count = total("copies")
    fact_df = warehouse.read("gold", gold.FACT_SALES)
    revenue = total(F.col("sls_sales") * F.col("copies"))
    expected[gold.FACT_SALES] = _compute_metrics(
        gold.build_weighted_fact(silver(SALES), silver),
        rows=weighted_count,
        revenue=revenue,
    )
    actual[gold.FACT_SALES] = _compute_metrics(
        fact_df, rows=row_count, revenue=total("sales_amount")
    )

    for name, build_members in (
        (gold.DIM_CUSTOMERS, gold.customer_members),
        (gold.DIM_PRODUCTS, gold.product_members),
    ):
        dim_df = warehouse.read("gold", name)
        key = dim_df.columns[0]
        expected[name] = _compute_metrics(
            build_members(warehouse.spark, silver),
            rows=weighted_count,
            keys=weighted_count,
            last_key=weighted_count,
        )
        actual[name] = _compute_metrics(
            dim_df,
            rows=row_count,
            keys=F.count_distinct(key),
            last_key=F.zeroifnull(F.max(key)),
        )
        fact_keys = fact_df.select(key).dropna().distinct()
        key_aggregates = {f"resolved_{key}s": row_count}
        for metrics, keys_df in (
            (expected, fact_keys),
            (actual, fact_keys.join(dim_df, key, "semi")),
        ):
            metrics[gold.FACT_SALES] = metrics[gold.FACT_SALES].union(
                _compute_metrics(keys_df, **key_aggregates)
            )

    sides = {
        "expected": labelled_union("relation", expected),
        "found": labelled_union("relation", actual),
    }
    comparison_df = (
        labelled_union("side", sides)
        .groupBy("relation", "measure")
        .pivot("side", list(sides))
        .max("value")
    )
    return comparison_df.withColumn("passed", F.col("expected") == F.col("found"))
