SELECT DISTINCT sls_ord_num AS order_number, cst_id AS customer_id, orders.delivered_ts AS order_ts,
       customers.delivered_ts AS customer_ts, customer_ts > order_ts AS customer_was_late
FROM crm_sales_delta AS orders JOIN crm_cust_delta AS customers ON cst_id = sls_cust_id
WHERE sls_ord_num IS NOT NULL AND abs(epoch_us(order_ts) - epoch_us(customer_ts)) <= 48 * 3600 * 1000000::BIGINT
