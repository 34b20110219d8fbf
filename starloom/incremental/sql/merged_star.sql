SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_sales AS sales_amount, cst_id AS customer_id,
       cntry AS country, product.prd_key AS product_number, cat AS category, prd_cost AS cost,
       sls_quantity AS quantity, sls_price AS price, sls_ship_dt AS ship_date, sls_due_dt AS due_date
FROM merge_sales_orders
LEFT JOIN merge_customers ON cst_id = sls_cust_id
LEFT JOIN silver_demographics AS person ON person.cid = cst_key
LEFT JOIN silver_locations AS place ON place.cid = cst_key
LEFT JOIN (FROM merge_product_versions WHERE prd_end_dt IS NULL) AS product ON product.prd_key = sls_prd_key
LEFT JOIN silver_categories ON id = cat_id
