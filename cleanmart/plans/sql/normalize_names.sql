-- Each distinct delivered name with its standard spelling.
WITH names AS (
    SELECT full_name AS raw_name, count(*) AS n_rows, {{trim(full_name)}} AS trimmed
    FROM shop_customers
    WHERE full_name IS NOT NULL
    GROUP BY full_name
), without_honorific AS (
    SELECT *, regexp_replace(lower(trimmed), '^(тов\.|(г-н|товарищ)({{space()}}|$))', '') AS bare
    FROM names
), spaced AS (
    SELECT *, regexp_replace({{trim(bare)}}, '{{space()}}+', ' ', 'g') AS words
    FROM without_honorific
)
SELECT raw_name, n_rows,
    CASE WHEN upper(trimmed) NOT IN ('', 'UNKNOWN', 'NAN', 'N/A') THEN {{title(words)}} END
        AS full_name
FROM spaced
