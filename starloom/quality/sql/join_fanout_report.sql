WITH repeated AS (
    SELECT *, count(*) AS dimension_rows
    FROM (
        SELECT 'customer' AS dimension, customer_id::VARCHAR AS natural_key FROM dim_customers
        UNION ALL SELECT 'product', product_number FROM dim_products WHERE product_number IS NOT NULL)
    GROUP BY ALL
    HAVING count(*) > 1),
referring AS (
    SELECT unnest(['customer', 'product']) AS dimension, unnest([sls_cust_id::VARCHAR, sls_prd_key]) AS natural_key,
           coalesce(sls_sales, 0) AS amount
    FROM silver_sales)
SELECT dimension, natural_key, dimension_rows, count(amount) AS line_count,
       count(amount) * (dimension_rows - 1) AS extra_lines,
       coalesce(sum(amount), 0)::BIGINT * (dimension_rows - 1) AS extra_amount
FROM repeated LEFT JOIN referring USING (dimension, natural_key)
GROUP BY 1, 2, 3
