-- The rows that the cascade removes, counted by the fault at the top of their chain of parents.
WITH rejects AS (
    SELECT DISTINCT source AS root_source, record_id,
        failures[1].column_name || ':' || failures[1].check_name AS reason
    FROM judged_rows
    WHERE len(failures) > 0
), roots AS (
    SELECT lost.source,
        replace(coalesce(parent.fk_column, lost.fk_column), '_id', 's') AS root_source,
        coalesce(parent.missing_id, lost.missing_id)::TEXT AS record_id
    FROM fk_cascade lost
    LEFT JOIN fk_cascade parent ON parent.source = 'orders'
        AND parent.record_id = CASE WHEN lost.source = 'payments' THEN lost.missing_id END
)
SELECT source, root_source, coalesce(reason, 'never delivered') AS reason, count(*) AS n_rows
FROM roots LEFT JOIN rejects USING (root_source, record_id)
GROUP BY ALL
