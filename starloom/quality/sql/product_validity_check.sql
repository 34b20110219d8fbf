SELECT *,
       CASE WHEN prd_start_dt IS NULL THEN 'no_start'
            WHEN prd_end_dt < prd_start_dt THEN 'ends_before_start'
            WHEN prd_end_dt IS NULL AND next_start IS NOT NULL THEN 'left_open'
            WHEN prd_end_dt >= next_start THEN 'overlap'
            WHEN prd_end_dt < next_start - 1 THEN 'gap' END AS issue,
       (prd_end_dt - next_start + 1)::INT AS days_off
FROM (
    SELECT *,
           CASE WHEN prd_start_dt IS NOT NULL THEN lead(prd_start_dt) OVER (
               PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_end_dt NULLS FIRST)
           END AS next_start
    FROM (SELECT DISTINCT prd_key, prd_id, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_key IS NOT NULL))
WHERE issue IS NOT NULL
