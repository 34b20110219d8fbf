SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date AS sls_order_dt, ship_date AS sls_ship_dt,
       due_date AS sls_due_dt, amount AS sls_sales, sls_quantity, price AS sls_price, delivered_ts
FROM sales_records
WHERE sls_ord_num IS NOT NULL OR delivered_ts IS NULL
QUALIFY delivered_ts IS NOT DISTINCT FROM max(delivered_ts) OVER (PARTITION BY sls_ord_num)
