SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT sls_cust_id AS customer_id, (DATE '2025-06-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT sls_ord_num) AS frequency, coalesce(sum(amount), 0)::BIGINT AS monetary
    FROM extract_lines
    WHERE sls_cust_id IS NOT NULL AND order_date < DATE '2025-06-01'
    GROUP BY 1)
