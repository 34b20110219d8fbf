SELECT *,
       lead(prd_start_dt - 1) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                    prd_line NULLS FIRST) AS end_date
FROM product_records
WHERE delivered_ts IS NULL
