WITH coded AS (
    SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw, marital_status AS label, ['M', 'S'] AS listed
    FROM customer_records WHERE delivered_ts IS NULL
    UNION ALL SELECT 'cst_gndr', cst_gndr, gender, ['M', 'F'] FROM customer_records WHERE delivered_ts IS NULL
    UNION ALL SELECT 'prd_line', prd_line, product_line, ['M', 'T', 'R', 'S'] FROM ended_product_records
    UNION ALL SELECT 'gen', gen, gender, ['F', 'FEMALE', 'M', 'MALE'] FROM demographic_records
    UNION ALL SELECT 'cntry', cntry, country, ['US', 'USA', 'UNITED STATES', 'UNITED STATES OF AMERICA', 'DE']
              FROM location_records)
SELECT *, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (
    SELECT column_name, coalesce(regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS code, label,
           CASE WHEN code = '' THEN 'missing' WHEN upper(code) IN listed THEN 'mapped' ELSE 'unmapped' END AS outcome
    FROM coded)
GROUP BY 1, 2, 3, 4
