-- The delivered orders with placeholder words as nulls, each row once.
SELECT DISTINCT
    order_id,
    customer_id,
    product_id,
    {{present(quantity)}} AS quantity,
    {{present(unit_price)}} AS unit_price,
    {{present(currency)}} AS currency,
    {{present(order_timestamp)}} AS order_timestamp,
    {{present(status)}} AS status
FROM shop_orders
