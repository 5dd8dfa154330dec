-- Each distinct event time text, parsed in whichever notation it fits.
SELECT event_timestamp AS raw_text, count(*) AS n_rows, notation, parsed
FROM shop_events
LEFT JOIN time_notations t ON t.raw_text = event_timestamp
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
