SELECT feed, file_path, count(line_no) AS record_count, count(*) FILTER (fault = 'bad_quoting') AS bad_quoting,
       count(*) FILTER (fault = 'bad_width') AS bad_width, count(*) FILTER (fault = 'bad_value') AS bad_value,
       count(fault) = 0 AS accepted
FROM (SELECT DISTINCT feed, file_path FROM feed_lines SEMI JOIN declared_columns USING (feed))
LEFT JOIN judged_records USING (feed, file_path)
GROUP BY ALL
