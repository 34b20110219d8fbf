"""Product deliveries: new, backdated and corrected versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import category_id, product_number
from starloom.incremental.quarantine import quarantine_keyless
from starloom.operators.joins import lookup
from starloom.operators.latest import latest_per_key
from starloom.plans.cleansing import cleanse_products
from starloom.plans.silver import with_load_timestamp
from starloom.schemas import PRODUCT_DELIVERIES, PRODUCTS
from starloom.sources.scratch import eager_checkpoint
from starloom.sources.warehouse import Warehouse


def _with_product_key(raw: DataFrame) -> DataFrame:
    """Add the key shared by all versions of a product in silver. Using a struct makes joins on it null-safe."""
    key = F.col("prd_key")
    return raw.withColumn(
        "product",
        F.struct(
            category_id(key).alias("cat_id"), product_number(key).alias("prd_key")
        ),
    )


def merge_product_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert the latest delivered row for each ``prd_id`` into bronze and silver.

    Only products that gain or lose a version are cleansed again, which recomputes their end dates. This requires the
    raw rows because silver does not retain the full key. Rows with a null id are quarantined.
    """
    quarantine_keyless(warehouse, PRODUCT_DELIVERIES, deliveries, "prd_id")
    bronze = warehouse.bronze(PRODUCTS)
    silver = warehouse.silver(PRODUCTS)
    latest = latest_per_key(
        deliveries.dropna(subset="prd_id"), ["prd_id"], ["delivered_ts"]
    )
    incoming = eager_checkpoint(latest.drop("delivered_ts"))
    existing = bronze.read_for_update()
    superseded = lookup(existing, incoming.select("prd_id"), ["prd_id"], "semi")
    merged = lookup(
        existing, incoming.select("prd_id"), ["prd_id"], "anti"
    ).unionByName(incoming)

    affected_keys = (
        _with_product_key(superseded.unionByName(incoming)).select("product").distinct()
    )
    updated = cleanse_products(
        lookup(_with_product_key(merged), affected_keys, ["product"], "semi").drop(
            "product"
        )
    )
    existing_silver = silver.read_for_update().withColumn(
        "product", F.struct("cat_id", "prd_key")
    )
    unchanged = lookup(existing_silver, affected_keys, ["product"], "anti").drop(
        "product"
    )
    # Write silver first: until bronze is rewritten, a rerun can still detect which products lost a version.
    silver.rewrite(unchanged.unionByName(with_load_timestamp(updated)))
    bronze.rewrite(merged)
