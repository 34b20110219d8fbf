SELECT grouping(country, category, order_year)::INT AS rolled_up, country, category, order_year,
       count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, year(order_date)::INT AS order_year FROM joined_star)
GROUP BY CUBE (country, category, order_year)
HAVING count(*) > 0
