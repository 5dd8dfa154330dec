-- The distinct products, converted, with their delivered row and the rules that they break.
WITH converted AS (
    SELECT
        d.product_id,
        d.product_name,
        d.category,
        {{double(d.price)}} AS price,
        d.currency,
        {{boolean(d.is_active)}} AS is_active,
        d AS delivered
    FROM distinct_products d
), checked AS (
    SELECT *, [
        ('product_id', 'unique', count(product_id) OVER (PARTITION BY product_id) > 1),
        ('product_id', 'not_null', delivered.product_id IS NULL),
        ('product_id', 'range', product_id < 1),
        ('product_name', 'not_null', delivered.product_name IS NULL),
        ('product_name', 'length', length({{trim(product_name)}}) < 2),
        ('product_name', 'pattern', regexp_full_match(product_name, '([A-ZА-ЯЁ]|{{space()}}){4,}')),
        ('category', 'not_null', delivered.category IS NULL),
        ('category', 'allowed', category NOT IN (
            'Electronics', 'Clothing', 'Home', 'Books', 'Sports', 'Toys', 'Food', 'Beauty', 'Other'
        )),
        ('price', 'not_null', delivered.price IS NULL),
        ('price', 'type', price IS NULL AND delivered.price IS NOT NULL),
        ('price', 'range', price <= 0 OR price > 10000000),
        ('currency', 'not_null', delivered.currency IS NULL),
        ('currency', 'allowed', currency NOT IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY')),
        ('is_active', 'not_null', delivered.is_active IS NULL),
        ('is_active', 'type', is_active IS NULL AND delivered.is_active IS NOT NULL)
    ]::STRUCT(column_name TEXT, check_name TEXT, broken BOOLEAN)[] AS checks
    FROM converted
)
SELECT * EXCLUDE (checks), [c FOR c IN checks IF c.broken] AS failures
FROM checked
