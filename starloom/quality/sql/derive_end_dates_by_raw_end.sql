SELECT *, (end_by_raw_end IS NULL) <> (end_by_start IS NULL) AS current_differs
FROM (
    SELECT prd_id, prd_key, prd_start_dt, raw_end_dt,
           lead(prd_start_dt - 1) OVER (
               PARTITION BY prd_key
               ORDER BY raw_end_dt NULLS FIRST, prd_start_dt NULLS FIRST, prd_id NULLS FIRST, place) AS end_by_raw_end,
           lead(prd_start_dt - 1) OVER (
               PARTITION BY prd_key
               ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, raw_end_dt NULLS FIRST, place) AS end_by_start
    FROM (SELECT *, prd_end_dt AS raw_end_dt, row_number() OVER () AS place FROM crm_prd_info))
