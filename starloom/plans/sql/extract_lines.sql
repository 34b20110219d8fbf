SELECT * EXCLUDE (delivered_ts) FROM sales_records WHERE delivered_ts IS NULL
