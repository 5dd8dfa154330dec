-- Rejected orders that meet every rule once their notation is repaired.
WITH rewritten AS (
    SELECT *, replace(delivered.unit_price, ',', '.') AS price
    FROM judged_orders
    LEFT JOIN time_notations ON raw_text = delivered.order_timestamp
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND len(failures) > 0
), repaired AS (
    SELECT order_id, customer_id, product_id, quantity,
        {{double(price)}} AS unit_price,
        upper({{trim(currency)}}) AS currency,
        parsed AS order_timestamp,
        lower({{trim(status)}}) AS status
    FROM rewritten
)
SELECT *
FROM repaired
WHERE order_id >= 1 AND customer_id >= 1 AND product_id >= 1 AND quantity >= 1
    AND unit_price BETWEEN 0 AND 1000000
    AND currency IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY')
    AND order_timestamp BETWEEN '2020-01-01' AND '2027-01-02'
    AND status IN ('pending', 'processing', 'completed', 'cancelled', 'refunded', 'shipped')
