"""Hash-based sampling that preserves referential integrity across warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, lookup
from starloom.plans.silver import Layer
from starloom.schemas import CUSTOMERS, SALES
from starloom.sources.warehouse import Warehouse

_SAMPLE_BUCKETS = 1_000_000


def is_sampled(key: Column, fraction: float) -> Column:
    """Check whether a key is in the sample. Only the key is hashed, so results are consistent across tables and runs."""
    return key.isNotNull() & (
        F.pmod(F.xxhash64(key), F.lit(_SAMPLE_BUCKETS)) < fraction * _SAMPLE_BUCKETS
    )


def store_customer_sample(
    warehouse: Warehouse, raw: Layer, fraction: float = 0.1
) -> DataFrame:
    """Sample customers and write all their raw records and sales to bronze tables named ``<table>_sample``.

    Returns the number of customer records and sales lines written for each sampled customer.
    """
    customers = raw(CUSTOMERS).filter(is_sampled(F.col("cst_id"), fraction))
    ids = broadcast_if_small(customers.select("cst_id").distinct())
    sales = lookup(
        raw(SALES).filter(is_sampled(F.col("sls_cust_id"), fraction)),
        ids,
        {"sls_cust_id": "cst_id"},
        "semi",
    )
    tables = warehouse.store_all(
        "bronze", {f"{CUSTOMERS}_sample": customers, f"{SALES}_sample": sales}
    )
    record_counts, line_counts = (
        table.read()
        .groupBy(F.col(key_col).alias("customer_id"))
        .agg(F.count("*").alias(count_col))
        for table, key_col, count_col in zip(
            tables, ["cst_id", "sls_cust_id"], ["record_count", "line_count"]
        )
    )
    return record_counts.join(line_counts, "customer_id", "left").fillna(
        0, ["line_count"]
    )
