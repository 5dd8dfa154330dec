-- The delivered events with placeholder words as nulls, each row once.
SELECT DISTINCT
    {{present(event_id)}} AS event_id,
    customer_id,
    {{present(event_type)}} AS event_type,
    {{present(event_timestamp)}} AS event_timestamp,
    product_id
FROM shop_events
