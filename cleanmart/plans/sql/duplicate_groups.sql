-- Products that share their name and category with another, each with its group's smallest id.
SELECT *, min(product_id) OVER namesakes AS first_id, count(*) OVER namesakes AS group_size
FROM (
    SELECT DISTINCT product_id, product_name, category
    FROM shop_products
    WHERE product_id IS NOT NULL
)
WINDOW namesakes AS (PARTITION BY product_name, category)
QUALIFY group_size > 1
