SELECT cst_id, cst_key, first_name AS cst_firstname, last_name AS cst_lastname, marital_status AS cst_marital_status,
       gender AS cst_gndr, cst_create_date, delivered_ts, count(*) OVER (PARTITION BY cst_id) AS records_seen
FROM ranked_customer_records
WHERE delivered_ts IS NOT NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY cst_id)
