SELECT * REPLACE (
    try_strptime(regexp_extract(sls_order_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS sls_order_dt,
    try_strptime(regexp_extract(sls_ship_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS sls_ship_dt,
    try_strptime(regexp_extract(sls_due_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS sls_due_dt,
    coalesce(abs(sls_price * sls_quantity), if(sls_sales > 0, sls_sales, NULL)) AS sls_sales,
    if(sls_price > 0, sls_price::DOUBLE, if(sls_quantity <> 0, sls_sales / sls_quantity, NULL)) AS sls_price)
FROM load_sales_files
