-- Each distinct delivered phone number in international form.
SELECT raw_phone, n_rows,
    CASE
        WHEN regexp_full_match(rest, '(\+7|7|8)?[34789]\d{9}') THEN '+7' || right(rest, 10)
        WHEN regexp_full_match(rest, '\+\d{8,15}') AND rest[2] NOT IN ('0', '7') THEN rest
    END AS phone
FROM (
    SELECT phone AS raw_phone, count(*) AS n_rows,
        regexp_replace(phone, '{{space()}}|[-.()]', '', 'g') AS rest
    FROM shop_customers
    WHERE phone IS NOT NULL
    GROUP BY phone
)
