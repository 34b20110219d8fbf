-- Every sales line of the extract (no delivered_ts) and the deliveries, raw and cleansed side by side.
SELECT *,
       try_strptime(regexp_extract(sls_order_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS order_date,
       try_strptime(regexp_extract(sls_ship_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS ship_date,
       try_strptime(regexp_extract(sls_due_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS due_date,
       coalesce(abs(sls_price * sls_quantity), if(sls_sales > 0, sls_sales, NULL)) AS amount,
       if(sls_price > 0, sls_price::DOUBLE, if(sls_quantity <> 0, sls_sales / sls_quantity, NULL)) AS price
FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta)
