-- Ids that were delivered more than once, and the columns in which their rows differ.
WITH records(source, record_id, record) AS (
    SELECT 'customers', customer_id, to_json(d) FROM shop_customers d
    UNION ALL SELECT 'products', product_id, to_json(d) FROM shop_products d
    UNION ALL SELECT 'orders', order_id, to_json(d) FROM shop_orders d
    UNION ALL SELECT 'payments', payment_id, to_json(d) FROM shop_payments d
    UNION ALL SELECT 'events', {{bigint(event_id)}}, to_json(d) FROM shop_events d
), repeats AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line
    FROM records
    QUALIFY count(record_id) OVER (PARTITION BY source, record_id) > 1
), cells AS (
    SELECT *, [{{present(text)}}] AS value
    FROM (SELECT *, record ->> column_name AS text FROM repeats JOIN shop_columns USING (source))
), versions AS (
    SELECT source, record_id, count(*) AS n_rows, count(DISTINCT content) AS n_versions
    FROM (
        SELECT source, record_id, line, list(value ORDER BY place) AS content
        FROM cells
        GROUP BY ALL
    )
    GROUP BY ALL
), conflicts AS (
    SELECT source, record_id, string_agg(column_name, ',' ORDER BY place) AS differing
    FROM (
        SELECT source, record_id, place, column_name
        FROM cells
        GROUP BY ALL
        HAVING count(DISTINCT value) > 1
    )
    GROUP BY ALL
)
SELECT * FROM versions LEFT JOIN conflicts USING (source, record_id)
