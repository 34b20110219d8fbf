"""Reconcile ERP customer records with the CRM: unmatched keys and conflicting attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN
from starloom.functions.keys import loose_number, strip_id_prefix, strip_id_separators
from starloom.operators.joins import lookup
from starloom.operators.projection import labelled_union
from starloom.plans.cleansing import newest_customer_records
from starloom.plans.silver import Layer
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS

_KEY_CLEANSERS = {DEMOGRAPHICS: strip_id_prefix, LOCATIONS: strip_id_separators}


def recover_unmatched_keys(raw: Layer) -> DataFrame:
    """Match ERP keys that fail the exact join against all current and historical CRM keys, using normalized forms.

    ``customer_id`` is populated only when there is exactly one candidate customer.
    """
    cid = F.col("cid")
    erp_keys = {
        table: raw(table)
        .select(cid.alias("raw_cid"), cleanse_key(cid).alias("cst_key"))
        .dropna()
        for table, cleanse_key in _KEY_CLEANSERS.items()
    }
    current_keys = newest_customer_records(raw(CUSTOMERS)).select("cst_key").distinct()
    unmatched = (
        lookup(
            labelled_union("table_name", erp_keys), current_keys, ["cst_key"], "anti"
        )
        .drop("cst_key")
        .distinct()
    )
    candidates = (
        raw(CUSTOMERS)
        .groupBy(F.nullif(loose_number(F.col("cst_key")), F.lit("")).alias("loose_key"))
        .agg(
            F.count_distinct("cst_id").alias("candidate_count"),
            F.min("cst_id").alias("customer_id"),
        )
    )
    return (
        lookup(
            unmatched.withColumn("loose_key", loose_number(F.col("raw_cid"))),
            candidates,
            ["loose_key"],
        )
        .fillna(0, ["candidate_count"])
        .withColumn(
            "customer_id", F.when(F.col("candidate_count") == 1, F.col("customer_id"))
        )
    )


def find_source_conflicts(silver: Layer) -> DataFrame:
    """Find customers with more than one gender, birthdate or country in the sources, and list the conflicting values."""
    is_known = F.col("value") != UNKNOWN
    customers = silver(CUSTOMERS).withColumnRenamed("cst_id", "customer_id")
    erp_attrs = (
        silver(DEMOGRAPHICS)
        .selectExpr("cid", "gen AS gender", "string(bdate) AS birthdate")
        .unpivot("cid", ["gender", "birthdate"], "attribute", "value")
        .union(silver(LOCATIONS).selectExpr("cid", "'country'", "cntry"))
        .filter(is_known)
        .distinct()
    )
    crm_attrs = customers.selectExpr(
        "customer_id", "'gender' AS attribute", "cst_gndr AS value"
    ).filter(is_known)
    # The collected values are needed in the output, and collect_set stores no duplicates.
    distinct_values = F.collect_set("value")
    return (
        lookup(customers, erp_attrs, {"cst_key": "cid"}, "inner")
        .select(*crm_attrs.columns)
        .union(crm_attrs)
        .groupBy("customer_id", "attribute")
        .agg(
            F.size(distinct_values).cast("long").alias("value_count"),
            F.array_join(F.sort_array(distinct_values), "|").alias("seen_values"),
        )
        .filter("value_count > 1")
    )
