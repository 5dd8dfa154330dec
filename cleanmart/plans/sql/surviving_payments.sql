-- Clean payments of surviving orders.
SELECT * FROM clean_payments SEMI JOIN surviving_orders USING (order_id)
