WITH sources AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS source_lines,
           coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount, coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM extract_lines
    GROUP BY 1),
facts AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_lines,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales_amount) FILTER (customer_key IS NULL OR product_key IS NULL), 0)::BIGINT AS orphan_amount
    FROM fact_sales
    GROUP BY 1)
SELECT order_month, source_lines, gold_lines, bronze_amount, silver_amount, gold_amount, orphan_amount,
       silver_amount - bronze_amount AS repair_effect, gold_amount - silver_amount AS fanout_effect
FROM sources JOIN facts ON order_month IS NOT DISTINCT FROM fact_month
