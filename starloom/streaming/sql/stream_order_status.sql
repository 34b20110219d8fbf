SELECT sls_ord_num AS order_number, count(*) AS statements, min(delivered_ts) AS first_ts,
       max(delivered_ts) AS last_ts, last(lines ORDER BY delivered_ts) AS line_count,
       last(stage ORDER BY delivered_ts) AS order_status, min(delivered_ts) FILTER (stage = 'shipped') AS shipped_ts
FROM (
    SELECT sls_ord_num, delivered_ts, count(*) AS lines,
           CASE count(ship_date) WHEN count(*) THEN 'shipped' WHEN 0 THEN 'open' ELSE 'partial' END AS stage
    FROM sales_records
    WHERE sls_ord_num IS NOT NULL AND delivered_ts IS NOT NULL
    GROUP BY 1, 2)
GROUP BY 1
