-- Rejected and orphaned orders as delivered; orphans have a reason that states their count.
WITH refused AS (
    SELECT delivered,
        CASE
            WHEN len(failures) > 0 THEN NULL
            WHEN customer_id IN (SELECT customer_id FROM clean_customers) THEN 'product'
            ELSE 'customer'
        END AS parent
    FROM judged_orders
    ANTI JOIN surviving_orders USING (order_id)
)
SELECT delivered.*,
    format('{0}_id отсутствует в {0}s ({1} записей)', parent, count(*) OVER (PARTITION BY parent))
        AS fk_violation_reason
FROM refused
