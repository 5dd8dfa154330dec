-- The fifteen products with the most units ordered.
SELECT product_name, sum(quantity)::BIGINT AS "count"
FROM surviving_orders
JOIN clean_products USING (product_id)
GROUP BY product_id, product_name
ORDER BY 2 DESC, product_id
LIMIT 15
