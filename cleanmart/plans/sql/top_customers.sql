-- The ten customers with the highest order value.
SELECT customer_id, full_name, sum(total_amount) AS buy_sum
FROM surviving_orders
JOIN clean_customers USING (customer_id)
GROUP BY customer_id, full_name
ORDER BY round(buy_sum, 4) DESC, customer_id
LIMIT 10
