WITH RECURSIVE all_orders AS (SELECT count(DISTINCT sls_ord_num) AS n FROM ordered_products),
found AS (
    SELECT sls_ord_num, [product] AS products FROM ordered_products
    UNION ALL
    SELECT sls_ord_num, list_append(products, product)
    FROM found JOIN ordered_products USING (sls_ord_num)
    WHERE len(products) < 4 AND product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= (SELECT greatest(5, ceil(n / 10000)) FROM all_orders))
SELECT products[1] AS product_1, products[2] AS product_2, products[3] AS product_3, products[4] AS product_4,
       len(products)::INT AS bundle_size, count(*) AS order_count, count(*) / (SELECT n FROM all_orders) AS support
FROM found
WHERE len(products) > 1
GROUP BY products
