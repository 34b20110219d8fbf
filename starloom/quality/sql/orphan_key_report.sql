SELECT *, count(*) AS row_count
FROM (
    SELECT 'sales_customer' AS relation, sls_cust_id::VARCHAR AS key_value
    FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
    UNION ALL SELECT 'sales_product', sls_prd_key FROM silver_sales ANTI JOIN current_versions ON prd_key = sls_prd_key
    UNION ALL SELECT 'product_category', cat_id FROM current_versions ANTI JOIN silver_categories ON id = cat_id
    UNION ALL SELECT 'customer_demographics', cst_key
              FROM silver_customers ANTI JOIN silver_demographics ON cid = cst_key
    UNION ALL SELECT 'customer_location', cst_key FROM silver_customers ANTI JOIN silver_locations ON cid = cst_key)
GROUP BY ALL
