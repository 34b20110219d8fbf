"""Queries that run each cleansing rule and join in isolation against a data directory.

Use them to debug an unexpected silver or gold value by comparing a rule's input and output row by row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import codes, dates, keys, money, text
from starloom.operators import versions
from starloom.operators.joins import lookup, lookup_all, prepare_lookup_join
from starloom.operators.projection import project
from starloom.plans import cleansing, gold
from starloom.plans.extracts import RUN_DATE, Extracts
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.inputs import read_input

_SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


def _select_with_rule_outputs(
    raw_df: DataFrame, id_col: str, *input_cols: str, **rules: Callable[..., Column]
) -> DataFrame:
    """Select the ID and input columns, followed by the result of applying each rule to the inputs."""
    output_cols = [
        rule(*map(F.col, input_cols)).alias(name) for name, rule in rules.items()
    ]
    return raw_df.select(*dict.fromkeys([id_col, *input_cols]), *output_cols)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw customer records with a null ID."""
    return read_input(spark, data_dir, CUSTOMERS).dropna(subset="cst_id")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer ID."""
    return cleansing.newest_customer_records(read_input(spark, data_dir, CUSTOMERS))


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the first and last name in each customer record."""
    trimmed_cols = [
        text.strip(F.col(name)).alias(name)
        for name in ("cst_firstname", "cst_lastname")
    ]
    return read_input(spark, data_dir, CUSTOMERS).select("cst_id", *trimmed_cols)


def decode_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label of every marital status code."""
    raw_df = read_input(spark, data_dir, CUSTOMERS)
    return _select_with_rule_outputs(
        raw_df, "cst_id", "cst_marital_status", label=codes.MARITAL_STATUS.decode
    )


def decode_crm_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map CRM gender codes to labels."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, CUSTOMERS),
        "cst_id",
        "cst_gndr",
        label=codes.CRM_GENDER.decode,
    )


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product line codes to labels."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, PRODUCTS),
        "prd_id",
        "prd_line",
        label=codes.PRODUCT_LINE.decode,
    )


def normalize_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ERP gender values to standard labels."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, DEMOGRAPHICS),
        "cid",
        "gen",
        label=codes.ERP_GENDER.decode,
    )


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize country values to standard names."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, LOCATIONS),
        "cid",
        "cntry",
        label=codes.COUNTRY.decode,
    )


def split_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw product key into a category ID and a product number."""
    raw_df = read_input(spark, data_dir, PRODUCTS)
    return _select_with_rule_outputs(
        raw_df,
        "prd_id",
        "prd_key",
        category_id=keys.category_id,
        product_number=keys.product_number,
    )


def default_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric cost of each product version, with a default for missing values."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, PRODUCTS),
        "prd_id",
        "prd_cost",
        cost=money.default_cost,
    )


def derive_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw product versions with derived end dates."""
    return cleansing.with_product_end_dates(read_input(spark, data_dir, PRODUCTS))


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed product versions that have no end date."""
    return versions.current_versions(
        Extracts(spark, data_dir).silver(PRODUCTS), "prd_end_dt"
    )


def parse_int_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer order, ship and due dates of each sales line."""
    date_cols = [
        dates.parse_int_date(F.col(name)).alias(name) for name in cleansing.SALES_DATES
    ]
    return read_input(spark, data_dir, SALES).select("sls_ord_num", *date_cols)


def repair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired amount for each sales line."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, SALES),
        "sls_ord_num",
        *_SALES_MEASURE_COLUMNS,
        amount=money.repair_sales
    )


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired price for each sales line."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, SALES),
        "sls_ord_num",
        *_SALES_MEASURE_COLUMNS,
        price=money.repair_price
    )


def strip_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the prefix from each demographics ID to get the customer number."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, DEMOGRAPHICS),
        "cid",
        "cid",
        customer_number=keys.strip_id_prefix,
    )


def strip_id_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the separators from each location ID to get the customer number."""
    return _select_with_rule_outputs(
        read_input(spark, data_dir, LOCATIONS),
        "cid",
        "cid",
        customer_number=keys.strip_id_separators,
    )


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set birthdates after the run date to null."""
    raw_df = read_input(spark, data_dir, DEMOGRAPHICS)
    return _select_with_rule_outputs(
        raw_df,
        "cid",
        "bdate",
        birthdate=lambda date_col: dates.nullify_future_date(date_col, RUN_DATE),
    )


def coerce_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category's boolean maintenance flag for each product version, or null if no category matches."""
    products = read_input(spark, data_dir, PRODUCTS).withColumn(
        "id", keys.category_id(F.col("prd_key"))
    )
    joined_df = lookup(products, read_input(spark, data_dir, CATEGORIES), ["id"])
    return _select_with_rule_outputs(
        joined_df, "prd_id", "maintenance", needs_maintenance=text.coerce_flag
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleansed sales columns and rename them to the fact table's business names."""
    sales = Extracts(spark, data_dir).silver(SALES)
    return project(
        sales,
        {
            source: target
            for target, source in gold.FACT_COLUMNS.items()
            if source in sales.columns
        },
    )


def join_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to all matching demographics records on customer number."""
    silver = Extracts(spark, data_dir).silver
    return lookup_all(silver(CUSTOMERS), silver(DEMOGRAPHICS), {"cst_key": "cid"})


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's gender, preferring the CRM value and falling back to the ERP value."""
    gender = F.expr(codes.prefer_source_sql("cst_gndr", "gen")).alias("gender")
    return join_demographics(spark, data_dir).select(
        "cst_id", "cst_gndr", "gen", gender
    )


def join_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to all matching locations on customer number."""
    silver = Extracts(spark, data_dir).silver
    return lookup_all(silver(CUSTOMERS), silver(LOCATIONS), {"cst_key": "cid"})


def join_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join product versions to all matching categories on category ID."""
    silver = Extracts(spark, data_dir).silver
    return lookup(silver(PRODUCTS), silver(CATEGORIES), {"cat_id": "id"})


def customer_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from surrogate key to customer ID."""
    customers = gold.dimension(
        spark, gold.DIM_CUSTOMERS, Extracts(spark, data_dir).silver
    )
    return customers.select("customer_key", "customer_id")


def product_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product number behind every surrogate key."""
    products = gold.dimension(
        spark, gold.DIM_PRODUCTS, Extracts(spark, data_dir).silver
    )
    return products.select("product_key", "product_number")


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the matching customer surrogate keys for each sales line."""
    join = prepare_lookup_join(customer_surrogate_key(spark, data_dir), "customer_id")
    return join(read_input(spark, data_dir, SALES), "sls_cust_id").select(
        "sls_ord_num", "sls_cust_id", "customer_key"
    )


def lookup_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the matching product surrogate keys for each sales line."""
    join = prepare_lookup_join(product_surrogate_key(spark, data_dir), "product_number")
    return join(read_input(spark, data_dir, SALES), "sls_prd_key").select(
        "sls_ord_num", "sls_prd_key", "product_key"
    )
