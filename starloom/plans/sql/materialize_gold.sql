SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       count(customer_key) AS with_customer, count(product_key) AS with_product
FROM fact_sales
GROUP BY 1
