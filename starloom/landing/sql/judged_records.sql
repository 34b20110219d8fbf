WITH unfit AS (
    SELECT DISTINCT feed, file_path, record_no, true AS has_bad_value
    FROM landed_fields JOIN declared_columns USING (feed, ordinal)
    WHERE field <> '' AND (data_type = 'BIGINT' AND NOT is_bigint OR data_type = 'DATE' AND NOT is_date))
SELECT feed, file_path, line_no, [nullif(field, '') FOR field IN fields] AS cells,
       CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN len(fields) <> width THEN 'bad_width'
            WHEN has_bad_value THEN 'bad_value' END AS fault
FROM landed_records
JOIN (SELECT feed, count(*) AS width FROM declared_columns GROUP BY feed) USING (feed)
LEFT JOIN unfit USING (feed, file_path, record_no)
WHERE line_no <> 1
