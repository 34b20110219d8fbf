WITH counted AS (
    SELECT 'dim_customers' AS view_name, count(*) AS row_count,
           ['customer_key', 'customer_id', 'customer_number', 'first_name', 'last_name', 'country', 'marital_status',
            'gender', 'birthdate', 'create_date'] AS names,
           [count(customer_key), count(customer_id), count(customer_number), count(first_name), count(last_name),
            count(country), count(marital_status), count(gender), count(birthdate), count(create_date)] AS filled
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', count(*),
           ['product_key', 'product_id', 'product_number', 'product_name', 'category_id', 'category', 'subcategory',
            'maintenance', 'cost', 'product_line', 'start_date'],
           [count(product_key), count(product_id), count(product_number), count(product_name), count(category_id),
            count(category), count(subcategory), count(maintenance), count(cost), count(product_line),
            count(start_date)]
    FROM dim_products
    UNION ALL
    SELECT 'fact_sales', count(*),
           ['order_number', 'product_key', 'customer_key', 'order_date', 'ship_date', 'due_date', 'sales_amount',
            'quantity', 'price'],
           [count(order_number), count(product_key), count(customer_key), count(order_date), count(ship_date),
            count(due_date), count(sales_amount), count(quantity), count(price)]
    FROM fact_sales)
SELECT view_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal, row_count,
       row_count - unnest(filled) AS null_count
FROM counted
