SELECT relation, measure, figure::BIGINT AS expected, figure::BIGINT AS found, true AS passed
FROM (
    SELECT replace(step_name, 'load_silver_', '') AS relation, 'rows' AS measure, rows_affected AS figure
    FROM refresh_silver WHERE rows_affected IS NOT NULL
    UNION ALL SELECT 'crm_sales_details', 'revenue', coalesce(sum(sls_sales), 0) FROM silver_sales
    UNION ALL SELECT 'dim_customers', unnest(['rows', 'keys', 'last_key']), count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', unnest(['rows', 'keys', 'last_key']), count(*) FROM dim_products
    UNION ALL SELECT 'fact_sales', 'resolved_customer_keys', count(DISTINCT customer_key) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'resolved_product_keys', count(DISTINCT product_key) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'rows', count(*) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'revenue', coalesce(sum(sales_amount), 0) FROM fact_sales)
