SELECT *, revenue - cost * units AS margin, margin / nullif(revenue, 0) AS margin_rate
FROM (
    SELECT product_key, product_number, category, cost, count(sls_prd_key) AS line_count,
           count(DISTINCT sls_cust_id) AS buyers, coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
           coalesce(sum(abs(sls_quantity)), 0)::BIGINT AS units, max(sls_order_dt) AS last_order_date
    FROM dim_products LEFT JOIN silver_sales ON sls_prd_key = product_number
    GROUP BY ALL)
