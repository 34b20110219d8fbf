SELECT log_id, step_name, execution_ts, rows_affected, list_sort(recent)[(len(recent) + 1) // 2] AS baseline,
       CASE WHEN rows_affected <= 0 THEN 'empty' WHEN 2 * rows_affected::HUGEINT < baseline THEN 'drop'
            WHEN rows_affected > 2 * baseline::HUGEINT THEN 'jump' END AS alert
FROM (
    SELECT *,
           list_reverse(list(rows_affected) FILTER (rows_affected > 0) OVER (
               PARTITION BY procedure_name, step_name ORDER BY execution_ts, log_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[1:5] AS recent
    FROM procedure_logs
    WHERE status = 'COMPLETED' AND rows_affected IS NOT NULL)
WHERE alert IS NOT NULL
