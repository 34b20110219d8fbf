-- Every product version of the extract (no delivered_ts) and the deliveries, raw and cleansed side by side.
SELECT *,
       translate(prd_key[1:5], '-', '_') AS category_id,
       prd_key[7:] AS product_number,
       regexp_replace(prd_cost, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS cost_text,
       CASE WHEN prd_cost IS NULL THEN 0
            WHEN regexp_full_match(cost_text, '[+-]?[0-9]+') THEN try_cast(cost_text AS BIGINT) END AS cost,
       CASE upper(regexp_replace(prd_line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
           WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring' WHEN 'R' THEN 'Roads' WHEN 'S' THEN 'Other Sales'
           ELSE 'n/a' END AS product_line
FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_delta)
