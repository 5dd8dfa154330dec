-- Products with their folded name and its number.
SELECT id, name, CASE WHEN name IS NOT NULL THEN dense_rank() OVER (ORDER BY name) - 1 END AS new_id
FROM (SELECT product_id AS id, {{fold(product_name)}} AS name FROM shop_products)
