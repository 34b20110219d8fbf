WITH yearly AS (
    SELECT sls_prd_key AS product, year(order_date)::INT AS order_year,
           coalesce(sum(amount), 0) AS revenue, coalesce(sum(abs(sls_quantity)), 0) AS units
    FROM extract_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL),
paired AS (
    SELECT coalesce(present.product, prior.product) AS product,
           coalesce(present.order_year, prior.order_year + 1) AS order_year,
           coalesce(present.revenue, 0) AS r, present.units AS q, coalesce(prior.revenue, 0) AS r0, prior.units AS q0,
           coalesce(present.units > 0 AND prior.units > 0, false) AS continues
    FROM yearly AS present
    FULL JOIN yearly AS prior
        ON present.product IS NOT DISTINCT FROM prior.product AND present.order_year = prior.order_year + 1)
SELECT category, order_year, sum(r)::BIGINT AS revenue, sum(r0)::BIGINT AS prior_revenue,
       sum(if(continues, 0, r))::BIGINT AS gained_revenue, sum(if(continues, 0, r0))::BIGINT AS lost_revenue,
       sum(r) FILTER (continues) / nullif(sum(q * r0 / q0) FILTER (continues), 0) AS price_factor,
       sum(q) FILTER (continues) / sum(q0) FILTER (continues) AS volume_factor,
       sum(q * r0 / q0) FILTER (continues) / nullif(sum(r0) FILTER (continues) * volume_factor, 0) AS mix_factor
FROM paired
LEFT JOIN (SELECT product_number, min(category) AS category FROM dim_products GROUP BY 1) ON product_number = product
GROUP BY category, order_year
