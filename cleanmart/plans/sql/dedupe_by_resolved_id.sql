-- The first delivered record of each user.
SELECT new_id, c.*, count(*) OVER (PARTITION BY new_id) AS n_records
FROM shop_customers c
JOIN resolve_ids ON id = customer_id
QUALIFY row_number() OVER (
    PARTITION BY new_id ORDER BY customer_id, full_name, email, phone, city, created_at
) = 1
