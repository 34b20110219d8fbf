"""Cleansing rules that transform raw tables into silver tables. This module performs no I/O.

Values that cannot be converted become null; use :func:`require_convertible` to raise an error instead.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import codes, keys
from starloom.functions.dates import (
    is_impossible_date,
    nullify_future_date,
    parse_int_date,
)
from starloom.functions.money import default_cost, repair_price, repair_sales
from starloom.functions.text import coerce_flag, strip
from starloom.operators.latest import latest_per_key
from starloom.operators.versions import with_end_date
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Predicates, by table and column, that flag raw values which would be lost in conversion. They never return null.
UNCONVERTIBLE_CHECKS: dict[str, dict[str, Callable[[Column], Column]]] = {
    PRODUCTS: {"prd_cost": lambda cost: default_cost(cost).isNull()},
    SALES: dict.fromkeys(SALES_DATES, is_impossible_date),
    CATEGORIES: {
        "maintenance": lambda flag: flag.isNotNull() & coerce_flag(flag).isNull()
    },
}


def newest_customer_records(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest raw record for each customer ID, followed by the aggregates in ``extra_aggs``.

    Ties on creation date are broken by the latest ``delivered_ts``, if that column is present.
    """
    recency_cols = [
        name for name in ("cst_create_date", "delivered_ts") if name in raw.columns
    ]
    return latest_per_key(
        raw.dropna(subset="cst_id"), ["cst_id"], recency_cols, *extra_aggs
    )


def cleanse_customer_fields(df: DataFrame) -> DataFrame:
    """Trim the names and decode marital status and gender. Other columns pass through."""
    return df.withColumns(
        {
            "cst_firstname": strip(F.col("cst_firstname")),
            "cst_lastname": strip(F.col("cst_lastname")),
            "cst_marital_status": codes.MARITAL_STATUS.decode(
                F.col("cst_marital_status")
            ),
            "cst_gndr": codes.CRM_GENDER.decode(F.col("cst_gndr")),
        }
    )


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer ID and cleanse its fields."""
    return cleanse_customer_fields(newest_customer_records(raw))


def with_product_end_dates(raw: DataFrame) -> DataFrame:
    """Replace each unreliable raw end date with the day before the next version of the full product key starts."""
    tiebreakers = ["prd_id", "prd_nm", "prd_cost", "prd_line"]
    return with_end_date(
        raw.drop("prd_end_dt"),
        "prd_key",
        "prd_start_dt",
        "prd_end_dt",
        ties=tiebreakers,
    )


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Split the key, convert the cost and product line, and derive the end date of every product version."""
    return with_product_end_dates(raw).select(
        "prd_id",
        keys.category_id(F.col("prd_key")).alias("cat_id"),
        keys.product_number(F.col("prd_key")).alias("prd_key"),
        "prd_nm",
        default_cost(F.col("prd_cost")).alias("prd_cost"),
        codes.PRODUCT_LINE.decode(F.col("prd_line")).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Parse dates and repair sales amounts and prices. Other columns pass through. Supports streaming input."""
    measure_cols = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    dates = {name: parse_int_date(F.col(name)) for name in SALES_DATES}
    # Use a single projection, because each repair must see the other column's raw value.
    return raw.withColumns(
        {
            **dates,
            "sls_sales": repair_sales(*measure_cols),
            "sls_price": repair_price(*measure_cols),
        }
    )


def cleanse_demographics(raw: DataFrame, run_date: date) -> DataFrame:
    """Normalize ERP customer numbers to the CRM format, nullify future birthdates and standardize gender."""
    return raw.withColumns(
        {
            "cid": keys.strip_id_prefix(F.col("cid")),
            "bdate": nullify_future_date(F.col("bdate"), run_date),
            "gen": codes.ERP_GENDER.decode(F.col("gen")),
        }
    )


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Normalize the customer numbers of ERP locations to the CRM format and standardize country names."""
    return raw.withColumns(
        {
            "cid": keys.strip_id_separators(F.col("cid")),
            "cntry": codes.COUNTRY.decode(F.col("cntry")),
        }
    )


def cleanse_categories(raw: DataFrame) -> DataFrame:
    """Convert each category's maintenance flag to a boolean."""
    return raw.withColumn("maintenance", coerce_flag(F.col("maintenance")))


def cleanse(table: str, raw: DataFrame, run_date: date) -> DataFrame:
    """Apply the cleansing rules for ``table``, which can be any of the six source tables."""
    rules = {
        CUSTOMERS: cleanse_customers,
        PRODUCTS: cleanse_products,
        SALES: cleanse_sales,
        DEMOGRAPHICS: lambda df: cleanse_demographics(df, run_date),
        LOCATIONS: cleanse_locations,
        CATEGORIES: cleanse_categories,
    }
    return rules[table](raw)


def require_convertible(table: str, raw: DataFrame) -> DataFrame:
    """Return the same rows with lazy assertions that fail on the first value that cleansing cannot convert."""
    for name, is_unconvertible in UNCONVERTIBLE_CHECKS.get(table, {}).items():
        error_message = F.format_string(f"Cannot convert {table}.{name}: '%s'", name)
        raw = raw.filter(
            F.assert_true(~is_unconvertible(F.col(name)), error_message).isNull()
        )
    return raw
