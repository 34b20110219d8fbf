"""Join key checks for the star schema: duplicate keys, orphan keys and join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import strip_id_prefix, strip_id_separators
from starloom.functions.money import total
from starloom.operators.projection import labelled_union
from starloom.operators.versions import current_versions
from starloom.plans.gold import customer_members, product_members
from starloom.plans.silver import Layer
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.session import small_tasks
from starloom.sources.scratch import written


def find_duplicate_values(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key``. A ``variant_count`` of 1 means the rows are identical."""
    return (
        df.dropna(subset=key)
        .groupBy(*df.columns)
        .count()
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .filter("row_count > 1")
    )


def find_duplicate_keys(raw: Layer) -> DataFrame:
    """Find duplicates in the five keys assumed to be unique. ERP customer IDs are normalized before comparison."""
    cid = F.col("cid")
    sources = {
        CUSTOMERS: (raw(CUSTOMERS), "cst_id"),
        PRODUCTS: (raw(PRODUCTS), "prd_id"),
        DEMOGRAPHICS: (
            raw(DEMOGRAPHICS).withColumn("cid", strip_id_prefix(cid)),
            "cid",
        ),
        LOCATIONS: (raw(LOCATIONS).withColumn("cid", strip_id_separators(cid)), "cid"),
        CATEGORIES: (raw(CATEGORIES), "id"),
    }
    return labelled_union(
        "table_name",
        {table: find_duplicate_values(*source) for table, source in sources.items()},
    )


def find_unmatched_values(
    source_df: DataFrame, key: str, target_df: DataFrame, target_key: str
) -> DataFrame:
    """Count rows per ``key`` value, including null, with no match in ``target_df``. One aggregation covers both sides."""
    source_keys = source_df.select(
        F.col(key).alias("value"), F.lit(False).alias("found")
    )
    target_keys = target_df.dropna(subset=target_key).select(target_key, F.lit(True))
    key_counts = (
        source_keys.union(target_keys)
        .groupBy("value")
        .agg(F.count("*").alias("row_count"), F.max("found").alias("found"))
    )
    return key_counts.filter(~F.col("found")).select(
        F.col("value").cast("string").alias("key_value"), "row_count"
    )


def find_orphan_keys(silver: Layer) -> DataFrame:
    """Find the unmatched keys in each of the star schema's five joins."""
    sales = silver(SALES)
    customers = silver(CUSTOMERS)
    products = current_versions(silver(PRODUCTS), "prd_end_dt")
    join_specs = {
        "sales_customer": (sales, "sls_cust_id", customers, "cst_id"),
        "sales_product": (sales, "sls_prd_key", products, "prd_key"),
        "product_category": (products, "cat_id", silver(CATEGORIES), "id"),
        "customer_demographics": (customers, "cst_key", silver(DEMOGRAPHICS), "cid"),
        "customer_location": (customers, "cst_key", silver(LOCATIONS), "cid"),
    }
    with small_tasks(sales, silver(DEMOGRAPHICS), silver(LOCATIONS)):
        return written(
            labelled_union(
                "relation",
                {
                    name: find_unmatched_values(*spec)
                    for name, spec in join_specs.items()
                },
            )
        )


def measure_join_fanout(spark: SparkSession, silver: Layer) -> DataFrame:
    """Measure the extra fact lines and revenue caused by each customer or product with multiple dimension rows."""
    sales = silver(SALES)

    def compute_fanout(
        members: DataFrame, natural_key: str, foreign_key: str
    ) -> DataFrame:
        key_counts = members.groupBy(F.col(natural_key).alias("key")).agg(
            F.sum("copies").alias("dimension_rows")
        )
        sales_totals = sales.groupBy(F.col(foreign_key).alias("key")).agg(
            F.count("*").alias("line_count"), total("sls_sales").alias("amount")
        )
        return (
            key_counts.filter("key IS NOT NULL AND dimension_rows > 1")
            .join(sales_totals, "key", "left")
            .fillna(0, ["line_count", "amount"])
            .selectExpr(
                "string(key) AS natural_key",
                "dimension_rows",
                "line_count",
                "line_count * (dimension_rows - 1) AS extra_lines",
                "amount * (dimension_rows - 1) AS extra_amount",
            )
        )

    fanout_by_dimension = {
        "customer": compute_fanout(
            customer_members(spark, silver), "customer_id", "sls_cust_id"
        ),
        "product": compute_fanout(
            product_members(spark, silver), "product_number", "sls_prd_key"
        ),
    }
    return labelled_union("dimension", fanout_by_dimension)
