-- One customer per chain of ids, with the facts of all its rows.
SELECT arg_min(customer_key, customer_id) AS customer_key, min(customer_id) AS customer_id, new_id,
    count(*) AS n_merged,
    CAST(sum(n_orders) AS BIGINT) AS n_orders, CAST(sum(n_events) AS BIGINT) AS n_events
FROM (
    SELECT customer_key, customer_id, new_id,
        (SELECT count(*) FROM fact_orders f WHERE f.customer_key = c.customer_key) AS n_orders,
        (SELECT count(*) FROM fact_events f WHERE f.customer_key = c.customer_key) AS n_events
    FROM dim_customer c JOIN resolve_ids ON id = customer_id
)
GROUP BY new_id
