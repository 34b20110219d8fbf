WITH totals AS (
    SELECT sls_cust_id AS cst_id, count(DISTINCT sls_ord_num) AS orders, count(DISTINCT sls_prd_key) AS products,
           sum(amount)::BIGINT AS spent, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           nullif(max(pause), 0)::INT AS longest_pause_days,
           first(sls_prd_key ORDER BY product_revenue DESC, sls_prd_key) FILTER (sls_prd_key IS NOT NULL) AS top_product
    FROM (
        SELECT *, order_date - lag(order_date) OVER (PARTITION BY sls_cust_id ORDER BY order_date) AS pause,
               sum(coalesce(amount, 0)) OVER (PARTITION BY sls_cust_id, sls_prd_key) AS product_revenue
        FROM extract_lines)
    GROUP BY 1)
SELECT cst_id AS customer_id, cst_key AS customer_number, coalesce(orders, 0) AS order_count,
       coalesce(products, 0) AS product_count, coalesce(spent, 0) AS revenue, first_order_date, last_order_date,
       longest_pause_days, top_product
FROM silver_customers LEFT JOIN totals USING (cst_id)
