SELECT step_name, date_trunc('month', make_timestamp(epoch_us(execution_ts)))::DATE AS log_month, count(*) AS loads,
       list(taken ORDER BY taken)[(count(*) + 1) // 2] AS median_seconds,
       list(taken ORDER BY taken)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(taken) AS max_seconds, sum(written) / nullif(sum(taken), 0) AS rows_per_second
FROM (
    SELECT *, split_part(message, ' ', 3)::BIGINT AS written, split_part(message, ' ', 6)::BIGINT AS taken
    FROM procedure_logs
    WHERE status = 'COMPLETED'
      AND regexp_full_match(message, 'Successfully loaded [0-9]{1,12} records in [0-9]{1,12} seconds'))
GROUP BY 1, 2
