-- The delivered customers with placeholder words as nulls, each row once.
SELECT DISTINCT
    customer_id,
    {{present(full_name)}} AS full_name,
    {{present(email)}} AS email,
    {{present(phone)}} AS phone,
    {{present(city)}} AS city,
    {{present(created_at)}} AS created_at
FROM shop_customers
