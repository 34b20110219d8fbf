SELECT file_path, line_no, cells[1] AS sls_ord_num, cells[2] AS sls_prd_key, cells[3]::BIGINT AS sls_cust_id,
       cells[4]::BIGINT AS sls_order_dt, cells[5]::BIGINT AS sls_ship_dt, cells[6]::BIGINT AS sls_due_dt,
       cells[7]::BIGINT AS sls_sales, cells[8]::BIGINT AS sls_quantity, cells[9]::BIGINT AS sls_price
FROM judged_records
WHERE feed = 'crm_sales_details' AND fault IS NULL
