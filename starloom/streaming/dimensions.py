"""Streaming upserts of customer and product deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import default_cost
from starloom.operators.versions import day_before_next
from starloom.plans.cleansing import cleanse_customer_fields, newest_customer_records
from starloom.sources.batches import UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.sinks import for_each_update, upsert_stream


def upsert_customers(warehouse: Warehouse, deliveries: DataFrame) -> UpsertTable:
    """Upsert the latest cleansed record for each customer, along with a count of the records received."""
    latest_records = cleanse_customer_fields(
        newest_customer_records(deliveries, F.count("*").alias("records_seen"))
    )
    return upsert_stream(
        warehouse, "silver", "delivered_customers", latest_records, ["cst_id"]
    )


def upsert_product_versions(warehouse: Warehouse, deliveries: DataFrame) -> UpsertTable:
    """Upsert one version per full product key and start date, each ending the day before the next one starts.

    Duplicates are resolved by latest delivery, then by highest id and raw cost. The streaming state holds the selected
    record per version and all start dates per key, so a batch can recompute the end dates of all versions of its keys
    without reading the target table.
    """
    start_date = F.col("prd_start_dt")
    cost = default_cost(F.col("winner.prd_cost"))
    state = (
        deliveries.dropna(subset=["prd_key", "prd_start_dt"])
        .withColumn("version", F.explode(F.array(start_date, F.lit(None))))
        .groupBy("prd_key", "version")
        .agg(
            F.max(F.struct("delivered_ts", "prd_id", "prd_cost")),
            F.collect_set(start_date),
        )
        .toDF("prd_key", "version", "winner", "starts")
    )

    def build_version_updates(batch_df: DataFrame) -> DataFrame:
        """Recompute end dates from each key's summary row (null ``version``). Only changed versions have ``winner``."""
        return (
            batch_df.withColumn("prd_start_dt", F.explode("starts"))
            .groupBy("prd_key", start_date)
            .agg(F.max(F.when(F.isnotnull("version"), F.col("winner"))).alias("winner"))
            .select(
                "prd_key",
                start_date,
                "winner.prd_id",
                cost.alias("prd_cost"),
                F.isnotnull("winner").alias("restated"),
            )
            .withColumn("prd_end_dt", day_before_next("prd_key", "prd_start_dt"))
        )

    name = "delivered_product_versions"
    schema = build_version_updates(state).drop("restated").schema
    versions = UpsertTable(
        warehouse,
        "silver",
        name,
        schema,
        ["prd_key", "prd_start_dt"],
        ["prd_id", "prd_cost"],
    )
    for_each_update(
        warehouse,
        name,
        state,
        lambda batch_df, batch_id: versions.write(
            build_version_updates(batch_df), batch_id
        ),
    )
    return versions
