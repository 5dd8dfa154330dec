-- Each distinct time text of events and orders, with the notation it fits and the time it gives.
WITH texts AS (
    SELECT raw_text, {{trim(raw_text)}} AS text
    FROM (
        SELECT event_timestamp AS raw_text FROM shop_events
        UNION SELECT order_timestamp FROM shop_orders
    )
), shaped AS (
    SELECT raw_text,
        CASE
            WHEN regexp_full_match(text, '\d\d\.\d\d\.\d{4}( \d\d:\d\d:\d\d)?') THEN 'dotted'
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}( \d\d:\d\d:\d\d)?') THEN 'slashed'
            ELSE 'iso'
        END AS shape,
        CASE shape
            WHEN 'dotted' THEN concat_ws('-', text[7:10], text[4:5], text[1:2]) || text[11:]
            WHEN 'slashed' THEN concat_ws('-', text[7:10], text[1:2], text[4:5]) || text[11:]
            ELSE text
        END AS iso
    FROM texts
)
SELECT raw_text, shape AS notation, {{time(iso)}} AS parsed
FROM shaped
WHERE parsed IS NOT NULL
