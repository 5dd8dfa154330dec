-- The dates on which something survives.
SELECT DISTINCT {{date_key(moment)}} AS date_key, moment::DATE AS full_date,
    year(moment)::INTEGER AS year, month(moment)::INTEGER AS month, day(moment)::INTEGER AS day,
    dayname(moment) AS day_of_week, (isodow(moment) > 5)::INTEGER AS is_weekend
FROM surviving_times
