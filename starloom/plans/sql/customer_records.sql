-- Every customer record of the extract (no delivered_ts) and the deliveries, raw and cleansed side by side.
SELECT *,
       regexp_replace(cst_firstname, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS first_name,
       regexp_replace(cst_lastname, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS last_name,
       CASE upper(regexp_replace(cst_marital_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
           WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS marital_status,
       CASE upper(regexp_replace(cst_gndr, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
           WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS gender
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta)
