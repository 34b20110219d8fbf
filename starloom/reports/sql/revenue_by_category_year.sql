SELECT category, year(order_date)::INT AS order_year, count(*) AS line_count,
       count(DISTINCT order_number) AS order_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM joined_star
GROUP BY ALL
