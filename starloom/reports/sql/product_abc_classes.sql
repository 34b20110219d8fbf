SELECT *, row_number() OVER ranking AS sales_rank,
       sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(revenue) OVER ranking - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (sum(revenue) OVER ranking - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT sls_prd_key AS product_number, sum(amount)::BIGINT AS revenue FROM extract_lines GROUP BY 1)
WHERE product_number IS NOT NULL AND revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, product_number)
