"""Warehouse table names and schemas. Key constraints are not enforced and all columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELIVERIES = "crm_cust_delta"
PRODUCT_DELIVERIES = "crm_prd_delta"
SALES_DELIVERIES = "crm_sales_delta"

FEED_LINES = "feed_lines"
AUDIT_LOG = "procedure_logs"

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"
# Column metadata key for the default SQL expression used when an insert omits the column.
DEFAULT = "default"

_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def _build_timestamped_schema(
    *base_fields: StructField, **columns: DataType
) -> StructType:
    return _build_schema(*base_fields, **columns).add(
        LOAD_TIMESTAMP_COLUMN, _TIMESTAMP, metadata={DEFAULT: "current_timestamp()"}
    )


# Schemas of the six source feeds, in silver load order.
BRONZE_SCHEMAS = {
    CUSTOMERS: _build_schema(
        cst_id=_LONG,
        cst_key=_STRING,
        cst_firstname=_STRING,
        cst_lastname=_STRING,
        cst_marital_status=_STRING,
        cst_gndr=_STRING,
        cst_create_date=_DATE,
    ),
    PRODUCTS: _build_schema(
        prd_id=_LONG,
        prd_key=_STRING,
        prd_nm=_STRING,
        prd_cost=_STRING,
        prd_line=_STRING,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
    SALES: _build_schema(
        sls_ord_num=_STRING,
        sls_prd_key=_STRING,
        sls_cust_id=_LONG,
        sls_order_dt=_LONG,
        sls_ship_dt=_LONG,
        sls_due_dt=_LONG,
        sls_sales=_LONG,
        sls_quantity=_LONG,
        sls_price=_LONG,
    ),
    DEMOGRAPHICS: _build_schema(cid=_STRING, bdate=_DATE, gen=_STRING),
    LOCATIONS: _build_schema(cid=_STRING, cntry=_STRING),
    CATEGORIES: _build_schema(
        id=_STRING, cat=_STRING, subcat=_STRING, maintenance=_STRING
    ),
}

SILVER_SCHEMAS = {
    CUSTOMERS: _build_timestamped_schema(*BRONZE_SCHEMAS[CUSTOMERS]),
    PRODUCTS: _build_timestamped_schema(
        prd_id=_LONG,
        cat_id=_STRING,
        prd_key=_STRING,
        prd_nm=_STRING,
        prd_cost=_LONG,
        prd_line=_STRING,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
    SALES: _build_timestamped_schema(
        sls_ord_num=_STRING,
        sls_prd_key=_STRING,
        sls_cust_id=_LONG,
        sls_order_dt=_DATE,
        sls_ship_dt=_DATE,
        sls_due_dt=_DATE,
        sls_sales=_LONG,
        sls_quantity=_LONG,
        sls_price=_DOUBLE,
    ),
    DEMOGRAPHICS: _build_timestamped_schema(*BRONZE_SCHEMAS[DEMOGRAPHICS]),
    LOCATIONS: _build_timestamped_schema(*BRONZE_SCHEMAS[LOCATIONS]),
    CATEGORIES: _build_timestamped_schema(
        id=_STRING, cat=_STRING, subcat=_STRING, maintenance=_BOOLEAN
    ),
}

# Maps each hourly CRM delivery to the base table whose columns it shares.
DELIVERY_BASE_TABLES = {
    CUSTOMER_DELIVERIES: CUSTOMERS,
    PRODUCT_DELIVERIES: PRODUCTS,
    SALES_DELIVERIES: SALES,
}

# Schemas of all warehouse input tables.
INPUT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    **{
        name: _build_schema(*BRONZE_SCHEMAS[base_table], delivered_ts=_TIMESTAMP)
        for name, base_table in DELIVERY_BASE_TABLES.items()
    },
    FEED_LINES: _build_schema(
        feed=_STRING, file_path=_STRING, line_no=_LONG, line=_STRING, line_id=_LONG
    ),
    AUDIT_LOG: _build_schema(
        log_id=_STRING,
        execution_ts=_TIMESTAMP,
        procedure_name=_STRING,
        step_name=_STRING,
        status=_STRING,
        rows_affected=_LONG,
        message=_STRING,
        error=_STRING,
        stack_trace=_STRING,
    ),
}
