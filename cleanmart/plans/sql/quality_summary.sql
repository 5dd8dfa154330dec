-- Delivered, distinct, accepted and rejected rows per source.
WITH deliveries(source, n_delivered) AS (
    SELECT 'customers', count(*) FROM shop_customers
    UNION ALL SELECT 'products', count(*) FROM shop_products
    UNION ALL SELECT 'orders', count(*) FROM shop_orders
    UNION ALL SELECT 'payments', count(*) FROM shop_payments
    UNION ALL SELECT 'events', count(*) FROM shop_events
)
SELECT source, n_delivered,
    count(failures) AS n_total,
    count(*) FILTER (len(failures) = 0) AS n_clean,
    n_total - n_clean AS n_rejected,
    if(n_total = 0, 100, 100 * n_clean / n_total) AS clean_pct,
    n_total = n_clean AS is_valid
FROM deliveries
LEFT JOIN judged_rows USING (source)
GROUP BY source, n_delivered
