-- The seconds of the day at which something survives.
SELECT DISTINCT {{time_key(moment)}} AS time_key, hour(moment)::INTEGER AS hour,
    minute(moment)::INTEGER AS minute, second(moment)::INTEGER AS second
FROM surviving_times
