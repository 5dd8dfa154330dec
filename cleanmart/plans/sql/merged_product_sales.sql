-- Units ordered per folded name and category.
SELECT min(product_id) AS product_id, {{fold(product_name)}} AS name, category,
    count(DISTINCT p.product_id) AS n_products, coalesce(sum(quantity), 0)::BIGINT AS units
FROM clean_products p
LEFT JOIN surviving_orders USING (product_id)
GROUP BY name, category
