-- Every non-empty record and header, with its unquoted fields, or null if its quoting is faulty.
WITH counted AS (
    SELECT *,
           if(feed = 'erp_loc_a101' AND line_no <> 1, len(regexp_extract_all(line, '"')), 0) AS quotes
    FROM feed_lines),
opened AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY feed, file_path ORDER BY line_no, line_id) - quotes) % 2 = 0 AS opens
    FROM counted),
joined AS (
    SELECT feed, file_path, record_no, min(line_no) AS line_no,
           string_agg(line, chr(10) ORDER BY placed.line_no, line_id) AS record
    FROM (
        SELECT *, count_if(opens) OVER (PARTITION BY feed, file_path ORDER BY line_no, line_id) AS record_no
        FROM opened) AS placed
    GROUP BY feed, file_path, record_no)
SELECT *,
       CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(record || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS fields
FROM joined
WHERE record <> ''
