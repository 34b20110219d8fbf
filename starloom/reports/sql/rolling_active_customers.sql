WITH visits AS (
    SELECT DISTINCT sls_cust_id, order_date AS visit, min(order_date) OVER (PARTITION BY sls_cust_id) AS first_visit
    FROM extract_lines
    WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL),
last_seen AS (
    SELECT order_date, sls_cust_id, first_visit, order_date - max(visit) AS days_ago
    FROM (SELECT DISTINCT visit AS order_date FROM visits)
    JOIN visits ON visit BETWEEN order_date - 364 AND order_date
    GROUP BY 1, 2, 3)
SELECT order_date, count(*) FILTER (first_visit = order_date) AS new_buyers,
       count(*) FILTER (days_ago < 1) AS buyers_1d, count(*) FILTER (days_ago < 7) AS buyers_7d,
       count(*) FILTER (days_ago < 30) AS buyers_30d, count(*) AS buyers_365d
FROM last_seen
GROUP BY 1
