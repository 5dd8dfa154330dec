-- Each distinct delivered email with its standard spelling.
SELECT raw_email, n_rows,
    CASE WHEN regexp_full_match(lowered, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN lowered END
        AS email
FROM (
    SELECT email AS raw_email, count(*) AS n_rows, lower({{trim(email)}}) AS lowered
    FROM shop_customers
    WHERE email IS NOT NULL
    GROUP BY email
)
