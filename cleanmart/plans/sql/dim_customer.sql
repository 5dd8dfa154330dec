-- Clean customers, keyed in the order of their ids.
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *,
    TIMESTAMP '2027-01-01' AS loaded_at
FROM clean_customers
