-- The distinct customers, converted, with their delivered row and the rules that they break.
WITH converted AS (
    SELECT
        d.customer_id,
        n.full_name,
        e.email,
        p.phone,
        c.city,
        {{time(d.created_at)}} AS created_at,
        d AS delivered
    FROM distinct_customers d
    LEFT JOIN normalize_names n ON n.raw_name = d.full_name
    LEFT JOIN normalize_emails e ON e.raw_email = d.email
    LEFT JOIN normalize_phones p ON p.raw_phone = d.phone
    LEFT JOIN normalize_cities c ON c.raw_city = d.city
), checked AS (
    SELECT *, [
        ('customer_id', 'unique', count(customer_id) OVER (PARTITION BY customer_id) > 1),
        ('customer_id', 'not_null', customer_id IS NULL),
        ('full_name', 'not_null', full_name IS NULL),
        ('full_name', 'length', length(full_name) < 3),
        ('phone', 'pattern', NOT regexp_full_match(phone, '\+7\d{10}')),
        ('city', 'length', length(city) < 2)
    ]::STRUCT(column_name TEXT, check_name TEXT, broken BOOLEAN)[] AS checks
    FROM converted
)
SELECT * EXCLUDE (checks), [c FOR c IN checks IF c.broken] AS failures
FROM checked
