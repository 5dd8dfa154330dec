-- Clean orders that lack only a clean customer, with the smallest clean id of the same user.
WITH heirs AS (
    SELECT new_id, min(customer_id) AS relinked_id
    FROM clean_customers JOIN resolve_ids ON id = customer_id
    GROUP BY new_id
)
SELECT order_id, customer_id, relinked_id, quantity * unit_price AS total_amount, currency
FROM clean_orders
SEMI JOIN clean_products USING (product_id)
ANTI JOIN clean_customers USING (customer_id)
JOIN resolve_ids ON id = customer_id
JOIN heirs USING (new_id)
