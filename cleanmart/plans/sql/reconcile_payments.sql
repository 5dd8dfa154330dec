-- Each surviving order against its clean payments.
SELECT order_id, total_amount,
    count(payment_id) AS n_payments,
    coalesce(sum(amount) FILTER (p.currency = o.currency), 0) AS paid_amount,
    CASE
        WHEN n_payments = 0 THEN 'unpaid'
        WHEN bool_or(p.currency <> o.currency) THEN 'other_currency'
        WHEN abs(paid_amount - total_amount) < 0.005 THEN 'paid'
        WHEN paid_amount < total_amount THEN 'underpaid'
        ELSE 'overpaid'
    END AS outcome
FROM surviving_orders o
LEFT JOIN clean_payments p USING (order_id)
GROUP BY order_id, total_amount
