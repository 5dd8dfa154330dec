-- The delivered products with placeholder words as nulls, each row once.
SELECT DISTINCT
    product_id,
    {{present(product_name)}} AS product_name,
    {{present(category)}} AS category,
    {{present(price)}} AS price,
    {{present(currency)}} AS currency,
    {{present(is_active)}} AS is_active
FROM shop_products
