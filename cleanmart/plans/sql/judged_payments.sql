-- The distinct payments, converted, with their delivered row and the rules that they break.
WITH converted AS (
    SELECT
        d.payment_id,
        d.order_id,
        d.payment_method,
        {{double(d.amount)}} AS amount,
        d.currency,
        {{time(d.payment_timestamp)}} AS payment_timestamp,
        d AS delivered
    FROM distinct_payments d
), checked AS (
    SELECT *, [
        ('payment_id', 'unique', count(payment_id) OVER (PARTITION BY payment_id) > 1),
        ('payment_id', 'not_null', delivered.payment_id IS NULL),
        ('payment_id', 'range', payment_id < 1),
        ('order_id', 'not_null', delivered.order_id IS NULL),
        ('order_id', 'range', order_id < 1),
        ('payment_method', 'not_null', delivered.payment_method IS NULL),
        ('payment_method', 'allowed', payment_method NOT IN (
            'card', 'paypal', 'bank_transfer', 'crypto', 'apple_pay', 'google_pay'
        )),
        ('amount', 'not_null', delivered.amount IS NULL),
        ('amount', 'type', amount IS NULL AND delivered.amount IS NOT NULL),
        ('amount', 'range', amount <= 0 OR amount > 50000000),
        ('currency', 'not_null', delivered.currency IS NULL),
        ('currency', 'allowed', currency NOT IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY', 'KZT')),
        ('payment_timestamp', 'not_null', delivered.payment_timestamp IS NULL),
        ('payment_timestamp', 'type',
            payment_timestamp IS NULL AND delivered.payment_timestamp IS NOT NULL),
        ('payment_timestamp', 'range', payment_timestamp NOT BETWEEN '2010-01-01' AND '2028-01-01')
    ]::STRUCT(column_name TEXT, check_name TEXT, broken BOOLEAN)[] AS checks
    FROM converted
)
SELECT * EXCLUDE (checks), [c FOR c IN checks IF c.broken] AS failures
FROM checked
