SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       count(*) FILTER (NOT merged) AS lines_before, count(*) FILTER (merged) AS lines_after,
       coalesce(sum(sls_sales) FILTER (NOT merged), 0)::BIGINT AS amount_before,
       coalesce(sum(sls_sales) FILTER (merged), 0)::BIGINT AS amount_after,
       lines_before <> lines_after OR amount_before <> amount_after AS restated
FROM (SELECT *, false AS merged FROM silver_sales UNION ALL BY NAME SELECT *, true AS merged FROM merge_sales_orders)
GROUP BY 1
