-- Each distinct delivered city with its standard spelling.
WITH cities AS (
    SELECT city AS raw_city, count(*) AS n_rows,
        regexp_replace(
            lower({{trim(city)}}),
            '^((п|ст|г|д|с|к|клх)\.|(клх|поселок|город|станция|деревня|село)({{space()}}|$))',
            ''
        ) AS place
    FROM shop_customers
    WHERE city IS NOT NULL
    GROUP BY city
), without_remarks AS (
    SELECT *, regexp_replace(place, '{{space()}}*\([^)]*\)', '', 'g') AS bare FROM cities
), trimmed AS (
    SELECT *, {{trim(bare)}} AS words FROM without_remarks
)
SELECT raw_city, n_rows,
    CASE words
        WHEN 'питер' THEN 'Санкт-Петербург'
        WHEN 'спб' THEN 'Санкт-Петербург'
        WHEN 'мск' THEN 'Москва'
        WHEN 'клх печора' THEN 'Печора'
        ELSE {{title(words)}}
    END AS city
FROM trimmed
