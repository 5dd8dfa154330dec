-- Surviving events by weekday, hour and type.
SELECT dayname(event_timestamp) AS day_of_week, hour(event_timestamp)::INTEGER AS hour, event_type,
    count(*) AS n_events, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT product_id) AS n_products
FROM surviving_events
GROUP BY ALL
