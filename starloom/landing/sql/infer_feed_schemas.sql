SELECT header.file_path, header.ordinal, header.field AS column_name,
       CASE WHEN bool_and(body.is_bigint) THEN 'bigint'
            WHEN bool_and(regexp_full_match(body.field, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(body.is_date) THEN 'date'
            WHEN bool_and(lower(body.field) IN ('yes', 'no', 'true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(body.field) AS value_count
FROM (FROM landed_fields WHERE line_no = 1 AND feed <> 'erp_loc_a101') AS header
LEFT JOIN (FROM landed_fields WHERE line_no <> 1 AND field <> '') AS body USING (file_path, width, ordinal)
GROUP BY ALL
