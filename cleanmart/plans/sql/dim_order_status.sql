-- The statuses of surviving orders, keyed alphabetically.
SELECT row_number() OVER (ORDER BY status) AS status_key, status AS status_name
FROM surviving_orders
GROUP BY status
