SELECT product_number, line_count, price_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(constant) < 1e-9, 0, constant) AS intercept
FROM (
    SELECT sls_prd_key AS product_number, count(*) AS line_count, count(DISTINCT sls_price) AS price_count,
           regr_slope(ln(sls_quantity), ln(sls_price)) AS slope,
           regr_intercept(ln(sls_quantity), ln(sls_price)) AS constant
    FROM crm_sales_details
    WHERE sls_prd_key IS NOT NULL AND sls_price > 0 AND sls_quantity > 0
    GROUP BY 1)
WHERE line_count >= 30 AND price_count >= 2
