SELECT cst_id AS customer_id, attribute, count(*) AS value_count, string_agg(stated, '|' ORDER BY stated) AS seen_values
FROM (
    SELECT cst_id, 'gender' AS attribute, cst_gndr AS stated FROM silver_customers
    UNION SELECT cst_id, 'gender', gen FROM silver_customers JOIN silver_demographics ON cid = cst_key
    UNION SELECT cst_id, 'birthdate', bdate::VARCHAR FROM silver_customers JOIN silver_demographics ON cid = cst_key
    UNION SELECT cst_id, 'country', cntry FROM silver_customers JOIN silver_locations ON cid = cst_key)
WHERE stated <> 'n/a'
GROUP BY 1, 2
HAVING count(*) > 1
