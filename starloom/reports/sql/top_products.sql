SELECT country, category,
       (row_number() OVER (PARTITION BY country, category ORDER BY revenue DESC, product_number))::INT AS sales_rank,
       product_number, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY country, category), 0) AS share
FROM (
    SELECT coalesce(country, 'n/a') AS country, coalesce(category, 'n/a') AS category, product_number,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM joined_star
    WHERE product_key IS NOT NULL
    GROUP BY ALL)
QUALIFY sales_rank <= 5
