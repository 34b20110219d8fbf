-- Within a customer id, a smaller precedence wins.
SELECT *,
       row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, delivered_ts DESC NULLS LAST, cst_key NULLS FIRST,
                    cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
                    cst_gndr NULLS FIRST) AS precedence
FROM customer_records
WHERE cst_id IS NOT NULL
