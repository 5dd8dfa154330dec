-- The five customers with the most orders.
SELECT customer_id, full_name, count(*) AS total_orders,
    max(order_timestamp)::DATE AS last_order_date
FROM surviving_orders
JOIN clean_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_orders DESC, customer_id
LIMIT 5
