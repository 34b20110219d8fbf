SELECT CASE WHEN years IS NULL OR years NOT BETWEEN 0 AND 110 THEN 'n/a' WHEN years < 30 THEN 'under 30'
            WHEN years < 45 THEN '30-44' WHEN years < 60 THEN '45-59' ELSE '60+' END AS age_band,
       gender, marital_status, coalesce(product_line, 'n/a') AS product_line, count(*) AS line_count,
       count(DISTINCT customer_id) AS buyers, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM (
    SELECT *, floor((strftime(order_date, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) / 10000) AS years
    FROM joined_star
    WHERE customer_key IS NOT NULL)
GROUP BY ALL
