-- One record per user, with each value from the newest clean record that has it.
SELECT new_id,
    any_value(full_name ORDER BY created_at DESC NULLS LAST, customer_id DESC) AS full_name,
    any_value(email ORDER BY created_at DESC NULLS LAST, customer_id DESC) AS email,
    any_value(phone ORDER BY created_at DESC NULLS LAST, customer_id DESC) AS phone,
    any_value(city ORDER BY created_at DESC NULLS LAST, customer_id DESC) AS city,
    min(created_at) AS first_created_at,
    count(*) AS n_records
FROM clean_customers JOIN resolve_ids ON id = customer_id
GROUP BY new_id
