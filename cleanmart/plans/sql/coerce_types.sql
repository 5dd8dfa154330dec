-- Each delivered order with its numbers and time converted.
SELECT order_id, q AS quantity, p AS unit_price, t AS order_timestamp,
    (q IS NULL AND {{present(o.quantity)}} IS NOT NULL)::INTEGER
    + (p IS NULL AND {{present(o.unit_price)}} IS NOT NULL)::INTEGER
    + (t IS NULL AND {{present(o.order_timestamp)}} IS NOT NULL)::INTEGER AS n_unreadable
FROM (
    SELECT *, {{bigint(quantity)}} AS q, {{double(unit_price)}} AS p, {{time(order_timestamp)}} AS t
    FROM shop_orders
) o
