SELECT step_no, 'load_data_into_silver_dataset' AS procedure_name, step_name,
       if(step_no = 1, 'RUNNING', 'COMPLETED') AS status, rows_affected
FROM (
    SELECT 1 AS step_no, 'PROCEDURE_START' AS step_name, NULL::BIGINT AS rows_affected
    UNION ALL SELECT 2, 'load_silver_crm_cust_info', count(DISTINCT cst_id) FROM crm_cust_info
    UNION ALL SELECT 3, 'load_silver_crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 4, 'load_silver_crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 5, 'load_silver_erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 6, 'load_silver_erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 7, 'load_silver_erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
    UNION ALL SELECT 8, 'PROCEDURE_END', NULL)
