-- Clean orders whose customer and product are clean too.
SELECT *, quantity * unit_price AS total_amount
FROM clean_orders
SEMI JOIN clean_customers USING (customer_id)
SEMI JOIN clean_products USING (product_id)
