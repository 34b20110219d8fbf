"""Erase the personal data of long-inactive customers, retaining their sales with null customer ids."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.functions.keys import strip_id_prefix, strip_id_separators
from starloom.operators.joins import broadcast_if_small, lookup
from starloom.operators.projection import union_all
from starloom.plans.gold import DIM_CUSTOMERS, materialize_star
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from starloom.session import run_in_parallel
from starloom.sources.scratch import written
from starloom.sources.warehouse import Warehouse

# The keys to erase are derived from the customer tables, so those are processed last. A rerun after an interruption
# then finds the same customers without having to persist a list of them.
_ERASURE_PHASES = [
    [
        (layer, name)
        for layer in ("bronze", "silver")
        for name in (SALES, DEMOGRAPHICS, LOCATIONS)
    ],
    [("bronze", CUSTOMERS)],
    [("silver", CUSTOMERS)],
]


def erase_inactive(
    spark: SparkSession, location: str, cutoff: date, *, prefix: str = "dwh"
) -> DataFrame:
    """Erase the customers who were created before ``cutoff`` and have no sales line dated on or after it.

    Their CRM records are deleted from bronze and silver, as are the ERP records for any of their customer numbers not
    shared with a remaining customer. Their sales lines are retained with a null id. A materialized star schema is
    rebuilt, and previous versions of all tables are truncated. Delivery stream logs and checkpoints are not modified.
    If the job is interrupted, rerun it.

    Returns ``rows_before``, ``rows_after`` and ``rows_erased`` (deleted or updated) by ``layer`` and ``table_name``.
    """
    warehouse = Warehouse(spark, location, prefix)
    if warehouse.savepoint("silver"):
        raise RuntimeError(
            "A silver load is unfinished. Resume it or roll it back first"
        )
    for relation in warehouse.relations():
        if table := warehouse.stored_table(*relation):
            table.read_for_update()
    customer_ids, customer_numbers = _find_keys_to_erase(warehouse, cutoff)

    def erase(relation: tuple[str, str]) -> DataFrame:
        return _erase_from_table(
            warehouse,
            *relation,
            customer_ids if relation[1] in (CUSTOMERS, SALES) else customer_numbers,
        )

    counts = [
        table_counts
        for phase in _ERASURE_PHASES
        for table_counts in run_in_parallel(spark, erase, phase)
    ]
    if warehouse.stored_table("gold", DIM_CUSTOMERS):
        materialize_star(warehouse)
    warehouse.truncate_earlier_states()
    return written(union_all(counts))


def _find_keys_to_erase(
    warehouse: Warehouse, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the customer ids and customer numbers to erase, each as a DataFrame with a ``due`` column."""
    raw_customers = warehouse.bronze(CUSTOMERS).read()
    customers = warehouse.silver(CUSTOMERS).read()
    recent_sales = (
        warehouse.silver(SALES)
        .read()
        .filter(F.col("sls_order_dt") >= date_literal(cutoff))
    )
    candidate_ids = (
        customers.filter(F.col("cst_create_date") < date_literal(cutoff))
        .select("cst_id")
        .distinct()
    )
    inactive_ids = lookup(
        candidate_ids,
        recent_sales.select("sls_cust_id").distinct(),
        {"cst_id": "sls_cust_id"},
        "anti",
    )
    ids_to_erase = broadcast_if_small(inactive_ids.toDF("due"))
    customer_keys = raw_customers.select("cst_id", "cst_key").union(
        customers.select("cst_id", "cst_key")
    )
    inactive_numbers = (
        lookup(customer_keys, ids_to_erase, {"cst_id": "due"}, "semi")
        .select("cst_key")
        .distinct()
    )
    retained_numbers = (
        lookup(customers, ids_to_erase, {"cst_id": "due"}, "anti")
        .select("cst_key")
        .distinct()
    )
    return ids_to_erase, broadcast_if_small(
        lookup(inactive_numbers, retained_numbers, ["cst_key"], "anti").toDF("due")
    )


def _erase_from_table(
    warehouse: Warehouse, layer: str, name: str, keys_to_erase: DataFrame
) -> DataFrame:
    table = (warehouse.bronze if layer == "bronze" else warehouse.silver)(
        name
    ).as_stored()
    should_erase = F.isnotnull("due")
    flagged_df = lookup(
        table.read().withColumn("person", _customer_identifier(layer, name)),
        keys_to_erase,
        {"person": "due"},
    )
    rows_before, rows_erased = flagged_df.agg(F.count("*"), F.count("due")).first()
    if rows_erased and name == SALES:
        table.replace(
            flagged_df.withColumn(
                "sls_cust_id", F.when(~should_erase, F.col("sls_cust_id"))
            )
        )
    elif rows_erased:
        table.replace(flagged_df.filter(~should_erase))
    return table.read().agg(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.lit(rows_before).cast("long").alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.lit(rows_erased).cast("long").alias("rows_erased"),
    )


def _customer_identifier(layer: str, name: str) -> Column:
    """Return a table's customer join key: the customer id, or the customer number normalized as in silver."""
    if name in (CUSTOMERS, SALES):
        return F.col("cst_id" if name == CUSTOMERS else "sls_cust_id")
    if layer == "silver":
        return F.col("cid")
    return (strip_id_prefix if name == DEMOGRAPHICS else strip_id_separators)(
        F.col("cid")
    )
