"""Rule-based clustering of customer IDs. Each cluster is identified by its smallest customer ID."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.functions.text import strip
from starloom.operators.components import with_component
from starloom.operators.joins import lookup
from starloom.operators.similarity import links_to_smallest, build_fuzzy_edges
from starloom.sources.scratch import written

# Sentinel value that the ERP uses for an unknown birthdate.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

_OUTPUT_COLUMNS = {"node": "cst_id", "component": "cluster_id"}


def cluster_by_customer_number(customers: DataFrame) -> DataFrame:
    """Assign a cluster to every ID in raw ``customers``, linking IDs that ever shared a trimmed customer number."""
    customer_number = F.nullif(strip(F.col("cst_key")), F.lit(""))
    pairs = customers.dropna(subset="cst_id").select(
        F.col("cst_id").alias("node"), customer_number.alias("number")
    )
    deduped = written(pairs.distinct())
    members = with_component(
        deduped, "node", links_to_smallest(deduped.dropna(), "number")
    ).withColumnsRenamed(_OUTPUT_COLUMNS)
    clusters = members.groupBy("cluster_id").agg(
        F.count_distinct("cst_id").alias("cluster_size"),
        F.count_distinct("number").alias("number_count"),
    )
    return lookup(
        members.select("cst_id", "cluster_id").distinct(), clusters, ["cluster_id"]
    )


def nullify_placeholder_birthdates(demographics: DataFrame) -> DataFrame:
    """Replace placeholder birthdates in silver demographics with null."""
    return demographics.withColumn(
        "bdate", F.nullif("bdate", date_literal(PLACEHOLDER_BIRTHDATE))
    )


def build_fuzzy_name_edges(people: DataFrame) -> DataFrame:
    """Build edges connecting people who share a birthdate and one name, with the other name within edit distance 2.

    ``people`` has ``node``, ``birthdate``, ``first_name`` and ``last_name``, all non-null, and is read several times.
    Exact matches on birthdate and both names are deduplicated to the smallest node before fuzzy matching.
    """
    match_cols = ["birthdate", "first_name", "last_name"]
    deduped = people.groupBy(*match_cols).agg(F.min("node").alias("node"))
    blocks = [
        F.struct(
            F.struct(
                "birthdate", F.lit(side).alias("side"), F.col(exact_col).alias("name")
            ).alias("block"),
            F.col(fuzzy_col).alias("text"),
        )
        for side, (exact_col, fuzzy_col) in enumerate(
            [("first_name", "last_name"), ("last_name", "first_name")]
        )
    ]
    return links_to_smallest(people, *match_cols).union(
        build_fuzzy_edges(deduped.select("node", F.inline(F.array(*blocks))))
    )


def cluster_by_name_and_birthdate(
    customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Cluster the silver customers matched by :func:`build_fuzzy_name_edges`, choosing the newest as the survivor."""
    named_customers = customers.filter("cst_firstname != '' AND cst_lastname != ''")
    birthdates = (
        nullify_placeholder_birthdates(demographics)
        .select("cid", "bdate")
        .dropna()
        .distinct()
    )
    people = written(
        lookup(named_customers, birthdates, {"cst_key": "cid"}, "inner").selectExpr(
            "cst_id AS node",
            "bdate AS birthdate",
            "lower(cst_firstname) AS first_name",
            "lower(cst_lastname) AS last_name",
            "cst_create_date",
        )
    )
    nodes = people.select("node", "cst_create_date").distinct()
    members = with_component(
        nodes, "node", build_fuzzy_name_edges(people)
    ).withColumnsRenamed(_OUTPUT_COLUMNS)
    survivor_id = F.max_by(
        "cst_id", F.struct("cst_create_date", F.bitwise_not("cst_id"))
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), survivor_id.alias("survivor_id")
    )
    return lookup(
        members.select("cst_id", "cluster_id"),
        clusters.filter("cluster_size > 1"),
        ["cluster_id"],
        "inner",
    )
