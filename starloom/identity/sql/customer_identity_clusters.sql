WITH RECURSIVE held AS (
    SELECT DISTINCT cst_id, nullif(regexp_replace(cst_key, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS number
    FROM customer_records
    WHERE cst_id IS NOT NULL),
links AS (SELECT DISTINCT one.cst_id AS a, other.cst_id AS b FROM held AS one JOIN held AS other USING (number)),
reached AS (
    SELECT cst_id, cst_id AS origin FROM held
    UNION SELECT b, origin FROM reached JOIN links ON a = cst_id WHERE origin < b),
members AS (SELECT cst_id, min(origin) AS cluster_id FROM reached GROUP BY 1)
SELECT cst_id, cluster_id, cluster_size, number_count
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT cst_id) AS cluster_size, count(DISTINCT number) AS number_count
    FROM members JOIN held USING (cst_id)
    GROUP BY 1) USING (cluster_id)
