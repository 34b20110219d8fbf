WITH held AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM ordered_products)
SELECT *, pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT sls_ord_num) FROM held) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
           b.orders AS orders_b
    FROM held AS a JOIN held AS b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
    GROUP BY ALL)
WHERE pair_orders >= 3
