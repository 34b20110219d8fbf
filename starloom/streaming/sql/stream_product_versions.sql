SELECT prd_key, prd_start_dt, prd_id, cost AS prd_cost,
       lead(prd_start_dt - 1) OVER (PARTITION BY prd_key ORDER BY prd_start_dt) AS prd_end_dt
FROM (
    FROM product_records
    WHERE delivered_ts IS NOT NULL AND prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prd_key, prd_start_dt
        ORDER BY delivered_ts DESC, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST) = 1)
