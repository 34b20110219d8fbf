SELECT table_name AS feed, column_name, ordinal_position::INT AS ordinal, data_type
FROM information_schema.columns
WHERE table_name IN (
    'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2')
