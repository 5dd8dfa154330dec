-- Pairs of products with the same name and category.
SELECT DISTINCT a.product_id AS id1, b.product_id AS id2, a.category
FROM shop_products a
JOIN shop_products b
    ON a.product_name IS NOT DISTINCT FROM b.product_name
    AND a.category IS NOT DISTINCT FROM b.category
    AND a.product_id < b.product_id
