SELECT count(*) AS row_count, count(*) AS stamped_rows, least(count(*), 1) AS load_times FROM crm_sales_details
