SELECT sls_ord_num AS order_number, count(*) AS line_count, count(DISTINCT sls_cust_id) AS customer_count,
       count(DISTINCT order_date) AS date_count, count(*) FILTER (ship_date < order_date) AS early_ship_lines,
       count(*) FILTER (due_date < order_date) AS early_due_lines,
       count(*) - count(DISTINCT row(*COLUMNS('^sls_'))) AS repeated_lines
FROM extract_lines
WHERE sls_ord_num IS NOT NULL
GROUP BY 1
HAVING customer_count > 1 OR date_count > 1 OR early_ship_lines > 0 OR early_due_lines > 0 OR repeated_lines > 0
