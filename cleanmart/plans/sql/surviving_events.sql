-- Clean events whose customer, and product if any, are clean too.
SELECT *
FROM clean_events
SEMI JOIN clean_customers USING (customer_id)
WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM clean_products)
