-- Each payment and order id, and whether that order was ever delivered.
SELECT payment_id, order_id, count(*) AS n_rows,
    EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id) AS matched
FROM shop_payments p
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY payment_id, order_id
