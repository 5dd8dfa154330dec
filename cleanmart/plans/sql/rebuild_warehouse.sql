-- The size and key range of each warehouse table.
SELECT * FROM (
    SELECT 'dim_customer', count(*), min(customer_key), max(customer_key) FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), min(product_key), max(product_key) FROM dim_product
    UNION ALL
    SELECT 'dim_order_status', count(*), min(status_key), max(status_key) FROM dim_order_status
    UNION ALL
    SELECT 'dim_date', count(*), min(date_key), max(date_key) FROM dim_date
    UNION ALL
    SELECT 'dim_time', count(*), min(time_key), max(time_key) FROM dim_time
    UNION ALL
    SELECT 'fact_orders', count(*), min(order_key), max(order_key) FROM fact_orders
    UNION ALL
    SELECT 'fact_events', count(*), min(event_key), max(event_key) FROM fact_events
    UNION ALL
    SELECT 'fact_payments', count(*), min(payment_key), max(payment_key) FROM fact_payments
) t(table_name, row_count, min_key, max_key)
