SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
       sls_quantity AS quantity, sls_sales AS sales_amount, prd_id AS product_id, prd_start_dt AS version_start,
       prd_cost AS unit_cost, sls_sales - prd_cost * abs(sls_quantity) AS margin
FROM (SELECT *, row_number() OVER () AS line_id FROM silver_sales)
LEFT JOIN silver_products ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
QUALIFY row_number() OVER (
    PARTITION BY line_id ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST) = 1
