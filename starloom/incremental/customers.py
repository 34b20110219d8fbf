"""Customer deliveries: the silver upsert, its change feed, and SCD Type 2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.latest import latest_per_key
from starloom.operators.versions import day_before_next
from starloom.plans.cleansing import cleanse_customer_fields, cleanse_customers
from starloom.plans.silver import with_load_timestamp
from starloom.schemas import CUSTOMERS
from starloom.sources.scratch import eager_checkpoint
from starloom.sources.warehouse import Warehouse

ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
_VALUE_COLUMNS = (*ATTRIBUTES, "cst_create_date")


def detect_customer_changes(customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the inserts and updates that raw ``deliveries`` would apply to the cleansed ``customers``.

    Each change has ``before`` and ``after`` structs; ``before`` is null for inserts. Incoming records older than the
    stored record are ignored.
    """
    incoming = cleanse_customers(deliveries).select(
        "cst_id", F.struct(*_VALUE_COLUMNS).alias("after")
    )
    existing = customers.select("cst_id", F.struct(*_VALUE_COLUMNS).alias("before"))
    return (
        incoming.join(existing, "cst_id", "left")
        .filter(
            "before.cst_create_date IS NULL OR after.cst_create_date >= before.cst_create_date"
        )
        .filter("after IS DISTINCT FROM before")
    )


def merge_customer_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert raw deliveries into the silver customers table and return the applied changes."""
    table = warehouse.silver(CUSTOMERS)
    changes = eager_checkpoint(
        detect_customer_changes(table.read_for_update(), deliveries)
    )
    table.merge(with_load_timestamp(changes.select("cst_id", "after.*")), ["cst_id"])
    return changes


def explode_changed_fields(changes: DataFrame) -> DataFrame:
    """Explode the output of :func:`detect_customer_changes` into one row per customer and changed column.

    Old and new values are cast to strings.
    """
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.isnull("before"), "insert")
            .otherwise("update")
            .alias("change_type"),
            F.col("before")[name].cast("string").alias("old_value"),
            F.col("after")[name].cast("string").alias("new_value"),
        )
        for name in _VALUE_COLUMNS
    ]
    return changes.select("cst_id", F.inline(F.array(*fields))).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def build_customer_scd2(extract: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with a version for each day on which a customer's cleansed attributes changed.

    Each version is valid until the day before the next, and undated records are dropped. Records are deduplicated to
    one row per customer and day before the window functions run.
    """
    daily_key = ["cst_id", "cst_create_date"]
    records = extract.unionByName(deliveries, allowMissingColumns=True).dropna(
        subset=daily_key
    )
    window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = F.struct(*ATTRIBUTES)
    return (
        cleanse_customer_fields(latest_per_key(records, daily_key, ["delivered_ts"]))
        .withColumn("repeats", attributes.eqNullSafe(F.lag(attributes).over(window)))
        .filter("NOT repeats")
        .select(
            "cst_id",
            F.row_number().over(window).cast("long").alias("version_no"),
            *ATTRIBUTES,
            F.col("cst_create_date").alias("valid_from"),
            day_before_next("cst_id", "cst_create_date").alias("valid_to"),
        )
    )
