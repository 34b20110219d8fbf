"""Gold layer: a star schema with two dimensions and the sales fact.

Each dimension is defined once, as a SQL template with ``{table}`` placeholders. Substituting catalog names produces
a persistent view; binding DataFrames produces a DataFrame.

All joins are left joins on keys that the sources do not enforce, so unmatched rows are kept and duplicate keys cause
fan-out. Surrogate keys are derived deterministically from the rows: they are stable across reads of unchanged tables,
but shift when the tables change. Always use dimensions and facts from the same snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.codes import prefer_source_sql
from starloom.operators.joins import (
    broadcast_if_small,
    broadcast_or_hashed,
    lookup,
    prepare_lookup_join,
    skew_join_condition_sql,
)
from starloom.operators.ordering import get_boundary_count, row_number_sql
from starloom.plans.keyed_sales import keyed_sales_sql
from starloom.plans.silver import Layer, silver_reader
from starloom.schemas import SALES, SILVER_SCHEMAS
from starloom.session import run_in_parallel
from starloom.sources.warehouse import Warehouse

DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES = STAR = (
    "dim_customers",
    "dim_products",
    "fact_sales",
)
DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)

# The columns of each gold relation, mapped to their silver source expressions.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": prefer_source_sql("cst_gndr", "gen"),
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "ship_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


# Pre-aggregate duplicate ERP records into counts before the join, so that they never land in a single task.
_CUSTOMER_MEMBERS_SQL = f"""
    SELECT {_select_list(CUSTOMER_COLUMNS)}, coalesce(person.copies, 1) * coalesce(place.copies, 1) AS copies
    FROM {{crm_cust_info}}
    LEFT JOIN (SELECT cid, bdate, gen, count(*) AS copies FROM {{erp_cust_az12}} GROUP BY ALL) AS person
        ON person.cid = cst_key
    LEFT JOIN (SELECT cid, cntry, count(*) AS copies FROM {{erp_loc_a101}} GROUP BY ALL) AS place
        ON {skew_join_condition_sql("place.cid", "cst_key")}"""

_PRODUCT_MEMBERS_SQL = f"""
    SELECT {_select_list(PRODUCT_COLUMNS)}, count(*) AS copies
    FROM {{crm_prd_info}}
    LEFT JOIN {{erp_px_cat_g1v2}} ON id = cat_id
    WHERE prd_end_dt IS NULL
    GROUP BY ALL"""


def _dimension_sql(spark: SparkSession, name: str) -> str:
    members_sql, key_col, columns, order_by = {
        DIM_CUSTOMERS: (
            _CUSTOMER_MEMBERS_SQL,
            "customer_key",
            CUSTOMER_COLUMNS,
            ["customer_id"],
        ),
        DIM_PRODUCTS: (
            _PRODUCT_MEMBERS_SQL,
            "product_key",
            PRODUCT_COLUMNS,
            ["start_date", "product_number"],
        ),
    }[name]
    return row_number_sql(
        members_sql, key_col, list(columns), order_by, get_boundary_count(spark)
    )


def _query_silver(spark: SparkSession, query: str, silver: Layer) -> DataFrame:
    return spark.sql(
        query,
        **{table: silver(table) for table in SILVER_SCHEMAS if f"{{{table}}}" in query},
    )


def customer_members(spark: SparkSession, silver: Layer) -> DataFrame:
    """Return the customer dimension without surrogate keys. Each row represents ``copies`` identical rows."""
    return _query_silver(spark, _CUSTOMER_MEMBERS_SQL, silver)


def product_members(spark: SparkSession, silver: Layer) -> DataFrame:
    """Return the product dimension without surrogate keys. Each row represents ``copies`` identical rows."""
    return _query_silver(spark, _PRODUCT_MEMBERS_SQL, silver)


def dimension(spark: SparkSession, name: str, silver: Layer) -> DataFrame:
    """``dim_customers``, numbered by customer id, or ``dim_products``, numbered by start date and product number."""
    return _query_silver(spark, _dimension_sql(spark, name), silver)


def build_sales_fact(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Build the fact from cleansed sales and both dimensions' surrogate keys, followed by ``extra_cols``.

    Each line joins to the current product version, regardless of its order date. The keys are read eagerly and then
    stay fixed, so ``sales_df`` may be a streaming DataFrame.
    """
    key_maps = {
        "sls_prd_key": products_df.select(
            F.col("product_number").alias("_natural"), "product_key"
        ),
        "sls_cust_id": customers_df.select(
            F.col("customer_id").alias("_natural"), "customer_key"
        ),
    }
    join_fns = run_in_parallel(
        sales_df.sparkSession,
        lambda key_map: prepare_lookup_join(key_map, "_natural"),
        key_maps.values(),
    )
    for foreign_key, join_fn in zip(key_maps, join_fns):
        sales_df = join_fn(sales_df, foreign_key).drop("_natural")
    return sales_df.select(
        *(F.col(source).alias(name) for name, source in FACT_COLUMNS.items()),
        *extra_cols,
    )


def build_weighted_fact(
    sales_df: DataFrame, silver: Layer, *attributes: str
) -> DataFrame:
    """Build a denormalized fact for reports that need dimension attributes and row weights but no surrogate keys.

    Cleansed sales lines are enriched with the given ``attributes`` from either dimension, or null when unmatched.
    Each row represents ``copies`` fact rows.
    """

    def compute_weights(
        members_df: DataFrame, natural_key: str, foreign_key: str
    ) -> DataFrame:
        selected_cols = [name for name in attributes if name in members_df.columns]
        weights_df = members_df.groupBy(
            F.col(natural_key).alias(foreign_key), *selected_cols
        ).agg(F.sum("copies").alias(f"_{natural_key}_copies"))
        # If no attributes are selected from a dimension, only its keys that cause fan-out affect the result.
        return (
            weights_df
            if selected_cols
            else weights_df.filter(f"_{natural_key}_copies > 1")
        )

    spark = sales_df.sparkSession
    lookup_dfs = [
        compute_weights(
            product_members(spark, silver), "product_number", "sls_prd_key"
        ),
        compute_weights(customer_members(spark, silver), "customer_id", "sls_cust_id"),
    ]
    products_df, customers_df = run_in_parallel(spark, broadcast_if_small, lookup_dfs)
    return lookup(
        lookup(sales_df, products_df, ["sls_prd_key"]), customers_df, ["sls_cust_id"]
    ).selectExpr(
        *sales_df.columns,
        *attributes,
        "coalesce(_product_number_copies, 1) * coalesce(_customer_id_copies, 1) AS copies",
    )


def publish_star_views(warehouse: Warehouse) -> None:
    """Create or replace the three gold views. They reflect later changes to silver without being republished."""
    spark = warehouse.spark
    table_names = {table: warehouse.silver(table).name for table in SILVER_SCHEMAS}
    queries = {
        name: _dimension_sql(spark, name).format(**table_names) for name in DIMENSIONS
    }
    run_in_parallel(
        spark,
        lambda name: warehouse.publish_view("gold", name, queries[name]),
        DIMENSIONS,
    )
    fact_sql = f"SELECT {_select_list(FACT_COLUMNS)} FROM ({keyed_sales_sql(spark)})"
    warehouse.publish_view("gold", FACT_SALES, fact_sql.format(**table_names))


def materialize_dimensions(
    warehouse: Warehouse, silver: Layer
) -> tuple[DataFrame, DataFrame]:
    """Write both dimensions as tables and return the stored customers and products."""
    dimensions = {name: dimension(warehouse.spark, name, silver) for name in DIMENSIONS}
    customers_table, products_table = warehouse.store_all("gold", dimensions)
    return customers_table.read(), products_table.read()


def materialize_star(warehouse: Warehouse, silver: Layer | None = None) -> None:
    """Write the star schema as tables in place of the views, with the fact partitioned by ``order_month``.

    The fact takes its surrogate keys from the stored dimensions. Lines without an order date go to the null partition.
    """
    silver = silver or silver_reader(warehouse)
    fact_df = build_sales_fact(
        silver(SALES), *materialize_dimensions(warehouse, silver)
    )
    warehouse.store(
        "gold",
        FACT_SALES,
        fact_df.withColumn("order_month", F.trunc("order_date", "month")),
        "order_month",
    )


def load_gold(warehouse: Warehouse, *, materialize: bool = False) -> None:
    """Publish the star schema from the stored silver tables as views, or as tables if ``materialize`` is set."""
    if materialize:
        materialize_star(warehouse)
    else:
        publish_star_views(warehouse)


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the three gold relations from the session's catalog, keyed by name with the fact last."""
    return {
        name: warehouse.spark.table(warehouse.name_of("gold", name)) for name in STAR
    }


def join_fact_to_dimensions(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Enrich every gold fact row with the given dimension ``attributes``, joining on the surrogate keys."""
    *dimension_dfs, fact_df = read_star(warehouse).values()
    selected_cols = ["customer_key", "product_key", *attributes]
    lookup_dfs = [
        df.select(*(name for name in selected_cols if name in df.columns))
        for df in dimension_dfs
    ]
    customers_df, products_df = run_in_parallel(
        warehouse.spark, broadcast_or_hashed, lookup_dfs
    )
    joined_df = lookup(
        lookup(fact_df, customers_df, ["customer_key"]), products_df, ["product_key"]
    )
    return joined_df.select(*fact_df.columns, *attributes)
