-- The row count of every raw, quarantine and warehouse table.
WITH sources(source, n_kept, n_distinct) AS (
    SELECT 'customers', count(*), (SELECT count(*) FROM distinct_customers) FROM clean_customers
    UNION ALL
    SELECT 'products', count(*), (SELECT count(*) FROM distinct_products) FROM clean_products
    UNION ALL
    SELECT 'orders', count(*), (SELECT count(*) FROM distinct_orders) FROM surviving_orders
    UNION ALL
    SELECT 'payments', count(*), (SELECT count(*) FROM distinct_payments) FROM surviving_payments
    UNION ALL
    SELECT 'events', count(*), (SELECT count(*) FROM distinct_events) FROM surviving_events
)
SELECT table_name, row_count FROM rebuild_warehouse
UNION ALL SELECT 'raw_' || source, n_kept FROM sources
UNION ALL SELECT source || '_quarantine', n_distinct - n_kept FROM sources
