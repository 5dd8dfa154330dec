-- The verdicts of all five sources, with each row's delivered and converted values as JSON.
SELECT 'customers' AS source, j.delivered.customer_id::TEXT AS record_id, failures,
    to_json(j.delivered) AS delivered, to_json(j) AS converted
FROM judged_customers j
UNION ALL
SELECT 'products' AS source, j.delivered.product_id::TEXT AS record_id, failures,
    to_json(j.delivered) AS delivered, to_json(j) AS converted
FROM judged_products j
UNION ALL
SELECT 'orders' AS source, j.delivered.order_id::TEXT AS record_id, failures,
    to_json(j.delivered) AS delivered, to_json(j) AS converted
FROM judged_orders j
UNION ALL
SELECT 'payments' AS source, j.delivered.payment_id::TEXT AS record_id, failures,
    to_json(j.delivered) AS delivered, to_json(j) AS converted
FROM judged_payments j
UNION ALL
SELECT 'events' AS source, j.delivered.event_id::TEXT AS record_id, failures,
    to_json(j.delivered) AS delivered, to_json(j) AS converted
FROM judged_events j
