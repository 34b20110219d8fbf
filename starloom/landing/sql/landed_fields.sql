SELECT *,
       regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
       regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field >= '0001'
           AND try_cast(field AS DATE) IS NOT NULL AS is_date
FROM (
    SELECT feed, file_path, record_no, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS ordinal,
           unnest(fields) AS field
    FROM landed_records)
