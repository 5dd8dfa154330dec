-- The distinct orders, converted, with their delivered row and the rules that they break.
WITH converted AS (
    SELECT
        d.order_id,
        d.customer_id,
        d.product_id,
        {{bigint(d.quantity)}} AS quantity,
        {{double(d.unit_price)}} AS unit_price,
        d.currency,
        {{time(d.order_timestamp)}} AS order_timestamp,
        d.status,
        d AS delivered
    FROM distinct_orders d
), checked AS (
    SELECT *, [
        ('order_id', 'unique', count(order_id) OVER (PARTITION BY order_id) > 1),
        ('order_id', 'not_null', delivered.order_id IS NULL),
        ('order_id', 'range', order_id < 1),
        ('customer_id', 'not_null', delivered.customer_id IS NULL),
        ('customer_id', 'range', customer_id < 1),
        ('product_id', 'not_null', delivered.product_id IS NULL),
        ('product_id', 'range', product_id < 1),
        ('quantity', 'not_null', delivered.quantity IS NULL),
        ('quantity', 'type', quantity IS NULL AND delivered.quantity IS NOT NULL),
        ('quantity', 'range', quantity < 1),
        ('unit_price', 'not_null', delivered.unit_price IS NULL),
        ('unit_price', 'type', unit_price IS NULL AND delivered.unit_price IS NOT NULL),
        ('unit_price', 'range', unit_price NOT BETWEEN 0 AND 1000000),
        ('currency', 'not_null', delivered.currency IS NULL),
        ('currency', 'allowed', currency NOT IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY')),
        ('order_timestamp', 'not_null', delivered.order_timestamp IS NULL),
        ('order_timestamp', 'type',
            order_timestamp IS NULL AND delivered.order_timestamp IS NOT NULL),
        ('order_timestamp', 'range', order_timestamp NOT BETWEEN '2020-01-01' AND '2027-01-02'),
        ('status', 'not_null', delivered.status IS NULL),
        ('status', 'allowed', status NOT IN (
            'pending', 'processing', 'completed', 'cancelled', 'refunded', 'shipped'
        ))
    ]::STRUCT(column_name TEXT, check_name TEXT, broken BOOLEAN)[] AS checks
    FROM converted
)
SELECT * EXCLUDE (checks), [c FOR c IN checks IF c.broken] AS failures
FROM checked
