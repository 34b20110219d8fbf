SELECT sls_order_dt AS order_date, count(*) AS line_count, count(DISTINCT sls_ord_num) AS order_count,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM merge_sales_orders
WHERE delivered_ts IS NOT NULL
GROUP BY 1
