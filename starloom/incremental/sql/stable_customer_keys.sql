SELECT cst_id AS customer_id, row_number() OVER (ORDER BY arrival NULLS FIRST, cst_id) AS customer_key,
       arrival IS NOT NULL AS is_new, row_number() OVER (ORDER BY cst_id) AS renumbered_key
FROM (
    SELECT cst_id, if(count(delivered_ts) = count(*), min(delivered_ts), NULL) AS arrival
    FROM customer_records
    WHERE cst_id IS NOT NULL
    GROUP BY cst_id)
