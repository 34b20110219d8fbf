SELECT merged.*,
       CASE WHEN held.cst_id IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (
    SELECT cst_id, cst_key, first_name AS cst_firstname, last_name AS cst_lastname,
           marital_status AS cst_marital_status, gender AS cst_gndr, cst_create_date
    FROM ranked_customer_records
    WHERE precedence = 1) AS merged
LEFT JOIN silver_customers AS held ON held.cst_id = merged.cst_id
