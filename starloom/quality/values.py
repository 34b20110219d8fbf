"""Value-level data quality checks on raw tables: column profiling, code coverage and unconvertible values."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import codes
from starloom.functions.money import total
from starloom.functions.text import strip
from starloom.operators.projection import labelled_union
from starloom.plans.cleansing import UNCONVERTIBLE_CHECKS
from starloom.plans.silver import Layer
from starloom.schemas import (
    CUSTOMERS,
    DELIVERY_BASE_TABLES,
    DEMOGRAPHICS,
    INPUT_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
)
from starloom.session import small_tasks
from starloom.sources.scratch import written
from starloom.sources.warehouse import Warehouse

# Maps each coded column to its source table and code mapping.
_CODED_COLUMNS = {
    "cst_marital_status": (CUSTOMERS, codes.MARITAL_STATUS),
    "cst_gndr": (CUSTOMERS, codes.CRM_GENDER),
    "prd_line": (PRODUCTS, codes.PRODUCT_LINE),
    "gen": (DEMOGRAPHICS, codes.ERP_GENDER),
    "cntry": (LOCATIONS, codes.COUNTRY),
}


def _value_counts(df: DataFrame) -> DataFrame:
    """Return value counts per column, with values as strings. Every column gets a row, even if the table is empty."""
    # Group integers before casting to string, so only the distinct values need formatting.
    column_structs = [
        F.struct(
            F.lit(index).alias("place"),
            (F.col(name) if dtype == "bigint" else F.lit(None).cast("long")).alias(
                "number"
            ),
            (F.lit(None) if dtype == "bigint" else F.col(name))
            .cast("string")
            .alias("text"),
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    column_names = F.lit(df.columns)
    counts = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("place", "number", "text")
        .count()
    )
    value = F.coalesce("text", F.col("number").cast("string"))
    placeholders = df.sparkSession.range(1).select(
        F.explode(column_names), F.lit(None), F.lit(0)
    )
    return counts.select(
        F.get(column_names, "place").alias("column_name"), value.alias("value"), "count"
    ).union(placeholders)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, blank, padded and distinct counts and the most frequent value for every column.

    Runs eagerly and scans each table's values once. The number of distinct values per task is bounded.
    """
    value = F.col("value")
    count = F.col("count")
    trimmed = F.col("trimmed")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value)))
    profiles = (
        labelled_union(
            "table_name", {name: _value_counts(df) for name, df in tables.items()}
        )
        .withColumn("trimmed", strip(value))
        .groupBy("table_name", "column_name")
        .agg(
            total(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(trimmed == "", count)).alias("blank_count"),
            total(F.when((trimmed != "") & (trimmed != value), count)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("long").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
    with small_tasks(*tables.values()):
        return written(profiles)


def compute_code_coverage(raw: Layer) -> DataFrame:
    """Return each distinct trimmed code with its label, mapping outcome and share of the table's rows."""

    def compute_column_coverage(
        column: str, table: str, mapping: codes.CodeMapping
    ) -> DataFrame:
        code = F.col("code")
        total_rows = raw(table).agg(F.count("*")).scalar()
        outcome = F.when(code == "", "missing").when(
            mapping.listed_label(code).isNull(), "unmapped"
        )
        return (
            raw(table)
            .groupBy(F.coalesce(strip(F.col(column)), F.lit("")).alias("code"))
            .agg(F.count("*").alias("row_count"))
            .select(
                code,
                mapping.decode(code).alias("label"),
                outcome.otherwise("mapped").alias("outcome"),
                "row_count",
                (F.col("row_count") / total_rows).alias("share"),
            )
        )

    return labelled_union(
        "column_name",
        {
            column: compute_column_coverage(column, *source)
            for column, source in _CODED_COLUMNS.items()
        },
    )


def split_unconvertible(table: str, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those a strict load accepts and rejects. Rejects list each failing column and value in ``reasons``."""
    failure_conditions = {
        name: check(F.col(name))
        for name, check in UNCONVERTIBLE_CHECKS[
            DELIVERY_BASE_TABLES.get(table, table)
        ].items()
    }
    reasons = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("raw_value"),
            ),
        )
        for name, condition in failure_conditions.items()
    ]
    is_invalid = reduce(or_, failure_conditions.values())
    return raw_df.filter(~is_invalid), raw_df.filter(is_invalid).withColumn(
        "reasons", F.array_compact(F.array(*reasons))
    )


def quarantine_unconvertible_rows(warehouse: Warehouse, raw: Layer) -> DataFrame:
    """Split each table with conversion checks into the bronze tables ``<table>_passed`` and ``<table>_unconvertible``.

    Returns the unconvertible values with their row counts.
    """
    tables = [
        table
        for table in INPUT_SCHEMAS
        if DELIVERY_BASE_TABLES.get(table, table) in UNCONVERTIBLE_CHECKS
    ]
    outputs = {}
    for table in tables:
        outputs[f"{table}_passed"], outputs[f"{table}_unconvertible"] = (
            split_unconvertible(table, raw(table))
        )
    warehouse.store_all("bronze", outputs)
    invalid_values = {
        table: warehouse.read("bronze", f"{table}_unconvertible").select(
            F.inline("reasons")
        )
        for table in tables
    }
    grouped = labelled_union("table_name", invalid_values).groupBy(
        "table_name", "column_name", "raw_value"
    )
    return grouped.agg(F.count("*").alias("row_count"))
