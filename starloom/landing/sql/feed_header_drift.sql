WITH headers AS (
    SELECT feed, file_path, string_split(replace(line, '"', ''), ',') AS names
    FROM feed_lines SEMI JOIN declared_columns USING (feed)
    WHERE line_no = 1),
found AS (
    SELECT feed, file_path, lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS column_name,
           min(place)::INT AS found_ordinal
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers)
    GROUP BY ALL),
declared AS (
    SELECT feed, file_path, column_name, ordinal AS declared_ordinal FROM headers JOIN declared_columns USING (feed))
SELECT feed, file_path, column_name,
       CASE WHEN declared_ordinal IS NULL THEN 'added' WHEN found_ordinal IS NULL THEN 'missing'
            ELSE 'moved' END AS drift,
       declared_ordinal, found_ordinal
FROM found FULL JOIN declared USING (feed, file_path, column_name)
WHERE column_name <> '' AND declared_ordinal IS DISTINCT FROM found_ordinal
