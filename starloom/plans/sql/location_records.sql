SELECT *,
       translate(cid, '-', '') AS customer_number,
       coalesce(regexp_replace(cntry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS code,
       CASE WHEN upper(code) IN ('US', 'USA', 'UNITED STATES', 'UNITED STATES OF AMERICA') THEN 'United States'
            WHEN upper(code) = 'DE' THEN 'Germany'
            ELSE coalesce(nullif(code, ''), 'n/a') END AS country
FROM erp_loc_a101
