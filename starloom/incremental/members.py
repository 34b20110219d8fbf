"""Dimension maintenance: stable surrogate keys and placeholders for late-arriving customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.codes import UNKNOWN
from starloom.functions.money import total
from starloom.operators.ordering import with_dense_key
from starloom.plans.cleansing import cleanse_customer_fields, newest_customer_records
from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, dimension
from starloom.plans.silver import silver_reader
from starloom.sources.scratch import eager_checkpoint, written
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

# Maps each placeholder attribute to the silver customer column that backfills it.
_DETAIL_COLUMNS = {
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
}


def get_customer_key_map(warehouse: Warehouse) -> Table:
    """Return the table that maps customer ids to stable surrogate keys, partitioned by assignment batch."""
    schema = StructType.fromDDL(
        "customer_id bigint, customer_key bigint, first_key bigint"
    )
    return warehouse.table("gold", "customer_keys", schema, partition_by="first_key")


def assign_customer_keys(key_map: Table, records: DataFrame) -> int:
    """Assign sequential surrogate keys to new ids in raw customer records, and return the previous maximum key.

    New ids are ordered by earliest ``delivered_ts``, if that column is present, and then by id.
    """
    existing = key_map.read_for_update()
    max_key = existing.agg(F.max("customer_key")).first()[0] or 0
    arrival = F.min("delivered_ts") if "delivered_ts" in records.columns else F.lit(0)
    ids = (
        records.dropna(subset="cst_id")
        .groupBy(F.col("cst_id").alias("customer_id"))
        .agg(arrival.alias("arrival"))
    )
    numbered = with_dense_key(
        ids.join(existing, "customer_id", "anti"), "place", ["arrival", "customer_id"]
    )
    key_map.rewrite(
        numbered.withColumns(
            {"customer_key": F.col("place") + max_key, "first_key": F.lit(max_key + 1)}
        )
    )
    return max_key


def get_journal_keys(warehouse: Warehouse, dim_name: str) -> DataFrame:
    """Update and return the sales journal's key map for a dimension, stored in gold as ``journal_<dimension>``.

    The map is seeded with the dimension's surrogate keys. Existing keys never change and new members get the next
    ones in sequence, so keys are consistent across all journal rows.
    """
    natural_key = {DIM_CUSTOMERS: "customer_id", DIM_PRODUCTS: "product_number"}[
        dim_name
    ]
    members = dimension(warehouse.spark, dim_name, silver_reader(warehouse))
    surrogate_key = members.columns[0]
    table = warehouse.table(
        "gold", f"journal_{dim_name}", members.select(surrogate_key, natural_key).schema
    )
    existing = table.read()
    keys_match = members[natural_key].eqNullSafe(existing[natural_key])
    new_members = written(
        members.join(
            existing.select(natural_key).distinct(), keys_match, "anti"
        ).select(surrogate_key, natural_key)
    )
    max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
    new_keys = with_dense_key(new_members, "place", [surrogate_key]).select(
        F.col("place") + max_key, natural_key
    )
    if not new_members.isEmpty():
        table.replace(existing.union(new_keys))
    return table.read()


def store_placeholders(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame
) -> Table:
    """Store a placeholder with line count and revenue for each id in cleansed ``sales`` missing from ``customers``."""
    unmatched = (
        sales.dropna(subset="sls_cust_id")
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(F.count("*").alias("line_count"), total("sls_sales").alias("sales_amount"))
        .join(
            customers.select(F.col("cst_id").alias("customer_id")).distinct(),
            "customer_id",
            "anti",
        )
    )
    placeholders = unmatched.select(
        "customer_id",
        F.lit(False).alias("resolved"),
        F.lit(None).cast("timestamp").alias("arrived_ts"),
        *(F.lit(UNKNOWN).alias(name) for name in _DETAIL_COLUMNS),
        "line_count",
        "sales_amount",
    )
    return warehouse.store("gold", "placeholder_customers", placeholders)


def resolve_placeholders(placeholders: Table, deliveries: DataFrame) -> None:
    """Backfill unresolved placeholders from the matching customer records in raw ``deliveries``."""
    latest = newest_customer_records(
        deliveries, F.min("delivered_ts").alias("arrived_ts")
    )
    incoming = cleanse_customer_fields(latest).select(
        F.col("cst_id").alias("customer_id"),
        F.lit(True).alias("resolved"),
        "arrived_ts",
        *(F.col(source).alias(name) for name, source in _DETAIL_COLUMNS.items()),
    )
    pending = (
        placeholders.read_for_update()
        .filter("NOT resolved")
        .select("customer_id", "line_count", "sales_amount")
    )
    placeholders.merge(
        eager_checkpoint(pending.join(incoming, "customer_id")), ["customer_id"]
    )
