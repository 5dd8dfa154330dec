-- Ranked frequency tables of three event columns.
SELECT column_name, value, count(*) AS n_rows,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM (
    SELECT 'event_type', event_type FROM shop_events
    UNION ALL SELECT 'customer_id', customer_id::TEXT FROM shop_events
    UNION ALL SELECT 'event_timestamp', event_timestamp FROM shop_events
) t(column_name, value)
WHERE value IS NOT NULL
GROUP BY column_name, value
