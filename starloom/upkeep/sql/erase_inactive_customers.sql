WITH due AS (
    SELECT cst_id
    FROM silver_customers
    ANTI JOIN (FROM silver_sales WHERE sls_order_dt >= DATE '2023-06-01') ON sls_cust_id = cst_id
    WHERE cst_create_date < DATE '2023-06-01'),
numbers AS (
    SELECT cst_key FROM crm_cust_info SEMI JOIN due USING (cst_id)
    EXCEPT SELECT cst_key FROM silver_customers ANTI JOIN due USING (cst_id)),
counted (layer, table_name, rows_before, rows_erased) AS (
    SELECT 'bronze', 'crm_cust_info', count(*), count(*) FILTER (cst_id IN (FROM due)) FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', count(*), count(*) FILTER (cst_id IN (FROM due)) FROM silver_customers
    UNION ALL
    SELECT unnest(['bronze', 'silver']), 'crm_sales_details', count(*), count(*) FILTER (sls_cust_id IN (FROM due))
    FROM silver_sales
    UNION ALL
    SELECT unnest(['bronze', 'silver']), 'erp_cust_az12', count(*), count(*) FILTER (cid IN (FROM numbers))
    FROM silver_demographics
    UNION ALL
    SELECT unnest(['bronze', 'silver']), 'erp_loc_a101', count(*), count(*) FILTER (cid IN (FROM numbers))
    FROM silver_locations)
SELECT layer, table_name, rows_before, rows_before - if(table_name = 'crm_sales_details', 0, rows_erased) AS rows_after,
       rows_erased
FROM counted
