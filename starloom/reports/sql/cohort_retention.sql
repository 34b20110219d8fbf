WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM extract_lines
    WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT sls_cust_id) AS active_buyers, count(DISTINCT sls_cust_id) / cohort_size AS retention,
       coalesce(sum(amount), 0)::BIGINT AS revenue
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM placed GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2, 3
