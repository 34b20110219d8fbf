SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT others) AS variant_count
FROM (
    SELECT 'crm_cust_info' AS table_name, cst_id::VARCHAR AS key_value,
           [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date::VARCHAR] AS others
    FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR,
                     [prd_key, prd_nm, prd_cost, prd_line, prd_start_dt::VARCHAR, prd_end_dt::VARCHAR]
              FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', customer_number, [bdate::VARCHAR, gen] FROM demographic_records
    UNION ALL SELECT 'erp_loc_a101', customer_number, [cntry] FROM location_records
    UNION ALL SELECT 'erp_px_cat_g1v2', id, [cat, subcat, maintenance] FROM erp_px_cat_g1v2)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
