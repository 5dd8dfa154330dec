-- Clean orders per user and currency.
SELECT coalesce(r.new_id, customer_id) AS new_id, currency,
    count(DISTINCT customer_id) AS n_ids, count(*) AS total_orders,
    sum(quantity * unit_price) AS buy_sum, max(order_timestamp)::DATE AS last_order_date
FROM clean_orders
LEFT JOIN resolve_ids r ON id = customer_id
GROUP BY 1, 2
