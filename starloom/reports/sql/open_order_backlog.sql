SELECT snapshot_date, count(order_date) AS open_lines, count(*) FILTER (due_date < snapshot_date) AS overdue_lines,
       coalesce(sum(amount), 0)::BIGINT AS open_amount
FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-05-31', INTERVAL 1 DAY))::DATE AS snapshot_date)
LEFT JOIN (SELECT *, if(sls_ship_dt IS NULL, DATE '9999-12-31', ship_date) AS closed FROM extract_lines)
    ON order_date <= snapshot_date AND snapshot_date < closed
GROUP BY 1
