-- The delivered payments with placeholder words as nulls, each row once.
SELECT DISTINCT
    payment_id,
    order_id,
    {{present(payment_method)}} AS payment_method,
    {{present(amount)}} AS amount,
    {{present(currency)}} AS currency,
    {{present(payment_timestamp)}} AS payment_timestamp
FROM shop_payments
