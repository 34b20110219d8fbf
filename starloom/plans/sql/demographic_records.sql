SELECT *,
       regexp_replace(cid, '^NAS', '') AS customer_number,
       if(bdate <= DATE '2025-06-01', bdate, NULL) AS birthdate,
       CASE upper(regexp_replace(gen, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
           WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
           ELSE 'n/a' END AS gender
FROM erp_cust_az12
