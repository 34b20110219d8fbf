WITH priced AS (
    SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_price AS price
    FROM crm_sales_details
    WHERE sls_price > 0),
medians AS (
    SELECT product_number, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY 1
    HAVING count(*) >= 5)
SELECT *, price / median_price AS ratio
FROM priced JOIN medians USING (product_number)
WHERE price > 5 * median_price::HUGEINT OR 5 * price::HUGEINT < median_price
