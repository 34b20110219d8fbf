WITH missed AS (
    SELECT *, regexp_replace(upper(regexp_replace(raw_cid, '[^A-Za-z0-9]', '', 'g')), '^(NAS)+', '') AS loose_key
    FROM (
        SELECT 'erp_cust_az12' AS table_name, cid AS raw_cid, customer_number FROM demographic_records
        UNION SELECT 'erp_loc_a101', cid, customer_number FROM location_records)
    ANTI JOIN silver_customers ON cst_key = customer_number
    WHERE raw_cid IS NOT NULL),
holders AS (
    SELECT cst_id, regexp_replace(upper(regexp_replace(cst_key, '[^A-Za-z0-9]', '', 'g')), '^(NAS)+', '') AS held
    FROM crm_cust_info)
SELECT table_name, raw_cid, loose_key, count(DISTINCT cst_id) AS candidate_count,
       if(candidate_count = 1, min(cst_id), NULL) AS customer_id
FROM missed LEFT JOIN holders ON nullif(held, '') = loose_key
GROUP BY 1, 2, 3
