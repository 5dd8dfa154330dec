-- What three further checks on orders would reject.
SELECT check_name, column_name,
    count(failures) AS n_failed,
    count(*) FILTER (len(failures) = 0) AS n_newly_rejected
FROM (VALUES
    ('quantity_at_most_50', 'quantity'),
    ('price_not_zero', 'unit_price'),
    ('has_time_of_day', 'order_timestamp')
) checks(check_name, column_name)
LEFT JOIN judged_orders ON CASE column_name
    WHEN 'quantity' THEN quantity > 50
    WHEN 'unit_price' THEN unit_price = 0
    ELSE order_timestamp::TIME = TIME '00:00:00'
END
GROUP BY ALL
