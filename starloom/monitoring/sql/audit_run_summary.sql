SELECT first(log_id ORDER BY execution_ts, log_id) AS run_id, procedure_name, min(execution_ts) AS started_ts,
       (epoch_us(max(execution_ts)) - epoch_us(min(execution_ts))) // 1000000 AS seconds,
       CASE WHEN bool_or(status = 'FAILED') THEN 'failed' WHEN bool_or(step_name = 'PROCEDURE_END') THEN 'completed'
            ELSE 'unfinished' END AS outcome,
       first(step_name ORDER BY execution_ts, log_id) FILTER (status = 'FAILED') AS failed_step,
       count(*) FILTER (loaded) AS tables_loaded,
       coalesce(sum(rows_affected) FILTER (loaded), 0)::BIGINT AS rows_loaded
FROM (
    SELECT *, status = 'COMPLETED' AND starts_with(step_name, 'load_silver_') AS loaded,
           count(*) FILTER (step_name = 'PROCEDURE_START')
               OVER (PARTITION BY procedure_name ORDER BY execution_ts, log_id) AS run_no
    FROM procedure_logs)
WHERE run_no > 0
GROUP BY procedure_name, run_no
