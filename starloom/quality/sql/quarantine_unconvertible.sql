SELECT *, count(*) AS row_count
FROM (
    SELECT if(delivered_ts IS NULL, 'crm_prd_info', 'crm_prd_delta') AS table_name, 'prd_cost' AS column_name,
           prd_cost AS raw_value
    FROM product_records WHERE cost IS NULL
    UNION ALL
    SELECT if(delivered_ts IS NULL, 'crm_sales_details', 'crm_sales_delta'), name, number::VARCHAR
    FROM (
        SELECT delivered_ts, unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS name,
               unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS number,
               unnest([order_date, ship_date, due_date]) AS parsed
        FROM sales_records)
    WHERE number BETWEEN 10000000 AND 99999999 AND parsed IS NULL
    UNION ALL
    SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance
    FROM category_records WHERE maintenance IS NOT NULL AND needs_maintenance IS NULL)
GROUP BY ALL
