WITH daily AS (
    SELECT *, [cst_key, first_name, last_name, marital_status, gender] AS attributes
    FROM ranked_customer_records
    WHERE cst_create_date IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY cst_id, cst_create_date)),
changes AS (
    FROM daily QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY cst_id ORDER BY cst_create_date))
SELECT cst_id, row_number() OVER in_time AS version_no, cst_key, first_name AS cst_firstname,
       last_name AS cst_lastname, marital_status AS cst_marital_status, gender AS cst_gndr,
       cst_create_date AS valid_from, lead(cst_create_date - 1) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cst_id ORDER BY cst_create_date)
