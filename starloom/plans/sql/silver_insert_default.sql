SELECT table_name, rows_affected + count(delivered_ts) AS row_count, rows_affected AS default_rows,
       least(rows_affected, 1) AS default_times, count(delivered_ts) AS stated_rows, max(delivered_ts) AS last_stated_ts
FROM (SELECT replace(step_name, 'load_silver_', '') AS table_name, rows_affected FROM refresh_silver)
LEFT JOIN crm_sales_delta ON table_name = 'crm_sales_details'
WHERE rows_affected IS NOT NULL
GROUP BY table_name, rows_affected
