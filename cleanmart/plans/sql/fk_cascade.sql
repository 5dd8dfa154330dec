-- The clean rows that don't survive, each with the first foreign key that it breaks.
WITH lost AS (
    SELECT 'orders' AS source, order_id AS record_id, customer_id, product_id
    FROM clean_orders ANTI JOIN surviving_orders USING (order_id)
    UNION ALL
    SELECT 'events', event_id, customer_id, product_id
    FROM clean_events ANTI JOIN surviving_events USING (event_id)
), removed AS (
    SELECT source, record_id, 'customer_id' AS fk_column, customer_id AS missing_id
    FROM lost ANTI JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT source, record_id, 'product_id', product_id
    FROM lost SEMI JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT 'payments', payment_id, 'order_id', order_id
    FROM clean_payments ANTI JOIN surviving_orders USING (order_id)
)
SELECT *, count(*) OVER (PARTITION BY source, fk_column) AS n_records FROM removed
