SELECT table_name, column_name, count(frequency) AS row_count, count(frequency) - count(cell) AS null_count,
       count(*) FILTER (trimmed = '') AS blank_count,
       count(*) FILTER (trimmed <> '' AND trimmed <> cell) AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length,
       first(cell ORDER BY frequency DESC, cell) AS top_value, coalesce(max(frequency), 0) AS top_count
FROM (SELECT feed AS table_name, column_name FROM declared_columns)
LEFT JOIN (
    SELECT *, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
           count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency
    FROM bronze_cells) USING (table_name, column_name)
GROUP BY ALL
