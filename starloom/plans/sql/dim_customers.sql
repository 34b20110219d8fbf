SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key, *
FROM (
    SELECT cst_id AS customer_id, cst_key AS customer_number, first_name, last_name, cntry AS country,
           marital_status, if(gender = 'n/a' AND gen IS NOT NULL, gen, gender) AS gender, bdate AS birthdate,
           cst_create_date AS create_date
    FROM newest_customer_records
    LEFT JOIN silver_demographics AS person ON person.cid = cst_key
    LEFT JOIN silver_locations AS place ON place.cid = cst_key)
