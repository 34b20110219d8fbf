SELECT coalesce(country, 'n/a') AS country, date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS line_count, avg(taken) AS mean_days,
       list(taken ORDER BY taken)[(count(*) + 1) // 2] AS median_days,
       list(taken ORDER BY taken)[(9 * count(*) + 9) // 10] AS p90_days,
       avg((ship_date > due_date)::INT) AS late_share
FROM (SELECT *, (ship_date - order_date)::INT AS taken FROM joined_star)
WHERE taken >= 0 AND due_date IS NOT NULL
GROUP BY 1, 2
