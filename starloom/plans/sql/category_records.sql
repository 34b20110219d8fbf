SELECT *,
       lower(regexp_replace(maintenance, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS word,
       CASE WHEN word IN ('yes', 'y', 'true', 't', '1') THEN true
            WHEN word IN ('no', 'n', 'false', 'f', '0') THEN false END AS needs_maintenance
FROM erp_px_cat_g1v2
