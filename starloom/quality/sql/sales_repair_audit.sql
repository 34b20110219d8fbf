SELECT CASE WHEN sls_sales IS NOT DISTINCT FROM amount THEN 'kept' WHEN sls_sales IS NULL THEN 'filled'
            WHEN amount IS NULL THEN 'nulled' ELSE 'changed' END AS sales_action,
       CASE WHEN sls_price IS NOT DISTINCT FROM price THEN 'kept' WHEN sls_price IS NULL THEN 'filled'
            WHEN price IS NULL THEN 'nulled' ELSE 'changed' END AS price_action,
       count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS raw_amount,
       coalesce(sum(amount), 0)::BIGINT AS silver_amount,
       count(*) FILTER (abs(amount - sls_quantity * price) > 0.001) AS still_inconsistent
FROM extract_lines
GROUP BY ALL
