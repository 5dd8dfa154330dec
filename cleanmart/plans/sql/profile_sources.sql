-- Nulls and distinct values in every column of the distinct source rows.
WITH records(source, record) AS (
    SELECT 'customers', to_json(d) FROM distinct_customers d
    UNION ALL SELECT 'products', to_json(d) FROM distinct_products d
    UNION ALL SELECT 'orders', to_json(d) FROM distinct_orders d
    UNION ALL SELECT 'payments', to_json(d) FROM distinct_payments d
    UNION ALL SELECT 'events', to_json(d) FROM distinct_events d
)
SELECT source, column_name, type_before AS data_type,
    count(record) AS n_rows,
    count(record ->> column_name) AS n_filled,
    n_rows - n_filled AS n_null,
    round_even(10000 * (n_rows - n_filled) / nullif(n_rows, 0), 0) / 100 AS null_pct,
    count(DISTINCT record ->> column_name) AS n_distinct
FROM shop_columns
LEFT JOIN records USING (source)
GROUP BY source, column_name, type_before
