-- Surviving orders with their dimension keys.
SELECT row_number() OVER (ORDER BY order_id) AS order_key, order_id, customer_key, product_key,
    status_key, quantity, unit_price, total_amount, surviving_orders.currency,
    {{date_key(order_timestamp)}} AS order_date_key, {{time_key(order_timestamp)}} AS order_time_key
FROM surviving_orders
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_order_status ON status_name = status
