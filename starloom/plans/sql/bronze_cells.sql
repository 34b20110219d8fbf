-- Every value of the six extracts as text.
SELECT 'crm_cust_info' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'crm_prd_info', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'crm_sales_details', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'erp_cust_az12', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'erp_loc_a101', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc_a101) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'erp_px_cat_g1v2', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
