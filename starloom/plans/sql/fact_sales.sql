SELECT sls_ord_num AS order_number, product_key, customer_key, order_date, ship_date, due_date,
       amount AS sales_amount, sls_quantity AS quantity, price
FROM extract_lines
LEFT JOIN dim_products ON product_number = sls_prd_key
LEFT JOIN dim_customers ON customer_id = sls_cust_id
