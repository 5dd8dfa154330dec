-- Customers with no surviving order.
SELECT customer_key, full_name FROM dim_customer ANTI JOIN surviving_orders USING (customer_id)
