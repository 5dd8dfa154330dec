-- The distinct events, converted, with their delivered row and the rules that they break.
WITH converted AS (
    SELECT
        {{bigint(d.event_id)}} AS event_id,
        d.customer_id,
        d.event_type,
        {{time(d.event_timestamp)}} AS event_timestamp,
        d.product_id,
        d AS delivered
    FROM distinct_events d
), checked AS (
    SELECT *, [
        ('event_id', 'unique', count(event_id) OVER (PARTITION BY event_id) > 1),
        ('event_id', 'not_null', delivered.event_id IS NULL),
        ('event_id', 'type', event_id IS NULL AND delivered.event_id IS NOT NULL),
        ('event_id', 'range', event_id < 1),
        ('customer_id', 'not_null', delivered.customer_id IS NULL),
        ('customer_id', 'range', customer_id < 1),
        ('event_type', 'not_null', delivered.event_type IS NULL),
        ('event_type', 'allowed', event_type NOT IN (
            'view', 'login', 'purchase', 'click', 'add_to_cart', 'logout', 'search'
        )),
        ('event_timestamp', 'not_null', delivered.event_timestamp IS NULL),
        ('event_timestamp', 'type',
            event_timestamp IS NULL AND delivered.event_timestamp IS NOT NULL),
        ('event_timestamp', 'range', event_timestamp > '2027-01-02'),
        ('product_id', 'range', product_id < 1)
    ]::STRUCT(column_name TEXT, check_name TEXT, broken BOOLEAN)[] AS checks
    FROM converted
)
SELECT * EXCLUDE (checks), [c FOR c IN checks IF c.broken] AS failures
FROM checked
