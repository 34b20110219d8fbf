SELECT step_name[13:] AS table_name, count(good_ts) AS good_loads, count(*) FILTER (status = 'FAILED') AS failures,
       max(good_ts) AS last_good_ts,
       ((SELECT epoch_us(max(execution_ts)) FROM procedure_logs) - epoch_us(max(good_ts))) // 1000000 AS stale_seconds,
       max(gap) // 1000000 AS longest_gap_seconds
FROM (
    SELECT *, if(status = 'COMPLETED' AND rows_affected > 0, execution_ts, NULL) AS good_ts,
           epoch_us(good_ts) - lag(epoch_us(good_ts)) OVER (PARTITION BY step_name ORDER BY good_ts) AS gap
    FROM procedure_logs
    WHERE starts_with(step_name, 'load_silver_'))
GROUP BY step_name
