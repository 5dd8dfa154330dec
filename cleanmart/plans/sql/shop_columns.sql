-- Every column of the five sources, with its stored and its declared type.
SELECT * FROM (VALUES
    ('customers', 1, 'customer_id', 'bigint', 'bigint'),
    ('customers', 2, 'full_name', 'string', 'string'),
    ('customers', 3, 'email', 'string', 'string'),
    ('customers', 4, 'phone', 'string', 'string'),
    ('customers', 5, 'city', 'string', 'string'),
    ('customers', 6, 'created_at', 'string', 'timestamp_ntz'),
    ('products', 1, 'product_id', 'bigint', 'bigint'),
    ('products', 2, 'product_name', 'string', 'string'),
    ('products', 3, 'category', 'string', 'string'),
    ('products', 4, 'price', 'string', 'double'),
    ('products', 5, 'currency', 'string', 'string'),
    ('products', 6, 'is_active', 'string', 'boolean'),
    ('orders', 1, 'order_id', 'bigint', 'bigint'),
    ('orders', 2, 'customer_id', 'bigint', 'bigint'),
    ('orders', 3, 'product_id', 'bigint', 'bigint'),
    ('orders', 4, 'quantity', 'string', 'bigint'),
    ('orders', 5, 'unit_price', 'string', 'double'),
    ('orders', 6, 'currency', 'string', 'string'),
    ('orders', 7, 'order_timestamp', 'string', 'timestamp_ntz'),
    ('orders', 8, 'status', 'string', 'string'),
    ('payments', 1, 'payment_id', 'bigint', 'bigint'),
    ('payments', 2, 'order_id', 'bigint', 'bigint'),
    ('payments', 3, 'payment_method', 'string', 'string'),
    ('payments', 4, 'amount', 'string', 'double'),
    ('payments', 5, 'currency', 'string', 'string'),
    ('payments', 6, 'payment_timestamp', 'string', 'timestamp_ntz'),
    ('events', 1, 'event_id', 'string', 'bigint'),
    ('events', 2, 'customer_id', 'bigint', 'bigint'),
    ('events', 3, 'event_type', 'string', 'string'),
    ('events', 4, 'event_timestamp', 'string', 'timestamp_ntz'),
    ('events', 5, 'product_id', 'bigint', 'bigint')
) t(source, place, column_name, type_before, type_after)
