SELECT to_timestamp((floor(epoch(delivered_ts) / 3600) - hours_back) * 3600) AS window_start, count(*) AS line_count,
       count(*) FILTER (order_date IS NULL) AS undated_lines,
       count(*) FILTER (order_date < make_timestamp(epoch_us(delivered_ts))::DATE - 3) AS late_lines,
       count(*) FILTER (sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL) AS keyless_lines,
       count(*) - count(*) FILTER (sls_quantity > 0 AND sls_price > 0 AND sls_quantity::HUGEINT * sls_price = sls_sales)
           AS bad_money_lines
FROM (SELECT *, unnest(range(6)) AS hours_back FROM sales_records WHERE delivered_ts IS NOT NULL)
GROUP BY 1
