WITH failing AS (
    SELECT 3 AS step_no FROM silver_products WHERE prd_cost IS NULL
    UNION SELECT 4 FROM quarantine_unconvertible WHERE table_name = 'crm_sales_details'
    UNION SELECT 7 FROM quarantine_unconvertible WHERE table_name = 'erp_px_cat_g1v2'
    UNION SELECT 9)
SELECT step_no, procedure_name, step_name, if(fails, 'FAILED', status) AS status,
       if(fails, NULL, rows_affected) AS rows_affected, fails AS has_error
FROM (SELECT *, step_no = (SELECT min(step_no) FROM failing) AS fails FROM refresh_silver)
WHERE step_no <= (SELECT min(step_no) FROM failing)
