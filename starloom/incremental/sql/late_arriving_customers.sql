WITH unknown_buyers AS (
    SELECT sls_cust_id AS customer_id, count(*) AS line_count, coalesce(sum(amount), 0)::BIGINT AS sales_amount
    FROM extract_lines ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL
    GROUP BY 1),
arrived AS (
    SELECT *, min(delivered_ts) OVER (PARTITION BY cst_id) AS arrived_ts
    FROM ranked_customer_records
    QUALIFY precedence = 1)
SELECT customer_id, cst_id IS NOT NULL AS resolved, arrived_ts, if(resolved, cst_key, 'n/a') AS customer_number,
       if(resolved, first_name, 'n/a') AS first_name, if(resolved, last_name, 'n/a') AS last_name,
       line_count, sales_amount
FROM unknown_buyers LEFT JOIN arrived ON cst_id = customer_id
