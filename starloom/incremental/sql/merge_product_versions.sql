WITH corrections AS (
    FROM product_records
    WHERE delivered_ts IS NOT NULL AND prd_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prd_id
        ORDER BY delivered_ts DESC, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                 prd_line NULLS FIRST, prd_start_dt NULLS FIRST) = 1),
merged AS (
    FROM product_records ANTI JOIN corrections USING (prd_id) WHERE delivered_ts IS NULL
    UNION ALL FROM corrections)
SELECT prd_id, category_id AS cat_id, product_number AS prd_key, prd_nm, cost AS prd_cost,
       product_line AS prd_line, prd_start_dt,
       lead(prd_start_dt - 1) OVER (
           PARTITION BY merged.prd_key
           ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, merged.prd_cost NULLS FIRST,
                    merged.prd_line NULLS FIRST) AS prd_end_dt
FROM merged
