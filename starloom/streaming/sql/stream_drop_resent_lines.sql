SELECT DISTINCT * EXCLUDE (delivered_ts) FROM crm_sales_delta
