-- The time of every surviving event, order and payment.
SELECT event_timestamp AS moment FROM surviving_events
UNION ALL SELECT order_timestamp FROM surviving_orders
UNION ALL SELECT payment_timestamp FROM surviving_payments
