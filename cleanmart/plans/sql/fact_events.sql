-- Surviving events with their dimension keys.
SELECT row_number() OVER (ORDER BY event_id) AS event_key, event_id, customer_key, product_key,
    event_type,
    {{date_key(event_timestamp)}} AS event_date_key, {{time_key(event_timestamp)}} AS event_time_key
FROM surviving_events
JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
