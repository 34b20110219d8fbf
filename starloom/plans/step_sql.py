"""DuckDB reference queries for the individual rules and storage steps; see :mod:`starloom.crosscheck`."""

DROP_NULL_KEYS = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"
LATEST_PER_KEY = "SELECT COLUMNS('^cst_') FROM newest_customer_records"
TRIM_NAMES = """
    SELECT cst_id, first_name AS cst_firstname, last_name AS cst_lastname
    FROM customer_records WHERE delivered_ts IS NULL"""
DECODE_MARITAL_STATUS = """
    SELECT cst_id, cst_marital_status, marital_status AS label FROM customer_records WHERE delivered_ts IS NULL"""
DECODE_CRM_GENDER = "SELECT cst_id, cst_gndr, gender AS label FROM customer_records WHERE delivered_ts IS NULL"
DECODE_PRODUCT_LINE = (
    "SELECT prd_id, prd_line, product_line AS label FROM ended_product_records"
)
NORMALIZE_ERP_GENDER = "SELECT cid, gen, gender AS label FROM demographic_records"
NORMALIZE_COUNTRY = "SELECT cid, cntry, country AS label FROM location_records"
SPLIT_PRODUCT_KEY = (
    "SELECT prd_id, prd_key, category_id, product_number FROM ended_product_records"
)
DEFAULT_COST = "SELECT prd_id, prd_cost, cost FROM ended_product_records"
DERIVE_END_DATES = """
    SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, end_date AS prd_end_dt
    FROM ended_product_records"""
PARSE_INT_DATE = (
    "SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales"
)
REPAIR_SALES = (
    "SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, amount FROM extract_lines"
)
REPAIR_PRICE = (
    "SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, price FROM extract_lines"
)
STRIP_ID_PREFIX = "SELECT cid, customer_number FROM demographic_records"
STRIP_ID_SEPARATORS = "SELECT cid, customer_number FROM location_records"
NULL_FUTURE_DATES = "SELECT cid, bdate, birthdate FROM demographic_records"
COERCE_FLAG = """
    SELECT prd_id, maintenance, needs_maintenance FROM silver_products LEFT JOIN category_records ON id = cat_id"""
PROJECT_RENAME = """
    SELECT sls_ord_num AS order_number, order_date, ship_date, due_date, amount AS sales_amount,
           sls_quantity AS quantity, price
    FROM extract_lines"""
JOIN_DEMOGRAPHICS = (
    "SELECT * FROM silver_customers LEFT JOIN silver_demographics ON cid = cst_key"
)
PREFER_SOURCE = f"""
    SELECT cst_id, cst_gndr, gen, if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS gender
    FROM ({JOIN_DEMOGRAPHICS})"""
JOIN_LOCATION = (
    "SELECT * FROM silver_customers LEFT JOIN silver_locations ON cid = cst_key"
)
JOIN_CATEGORY = (
    "SELECT * FROM silver_products LEFT JOIN silver_categories ON id = cat_id"
)
CUSTOMER_SURROGATE_KEY = "SELECT customer_key, customer_id FROM dim_customers"
PRODUCT_SURROGATE_KEY = "SELECT product_key, product_number FROM dim_products"
LOOKUP_CUSTOMER_KEY = """
    SELECT sls_ord_num, sls_cust_id, customer_key
    FROM crm_sales_details LEFT JOIN dim_customers ON customer_id = sls_cust_id"""
LOOKUP_PRODUCT_KEY = """
    SELECT sls_ord_num, sls_prd_key, product_key
    FROM crm_sales_details LEFT JOIN dim_products ON product_number = sls_prd_key"""

LOAD_IF_EMPTY = "SELECT * FROM crm_cust_info"
SCAN_TABLE = "SELECT * FROM crm_sales_details"
PUBLISH_VIEW = "SELECT * FROM current_versions"
AUDIT_LOAD = "SELECT step_name, status, rows_affected, rows_affected AS stored_rows FROM refresh_silver"
