-- Each column's type and null count before and after validation.
SELECT source, column_name, type_before, type_after,
    count(delivered) FILTER (
        (if(type_after IN ('string', 'timestamp_ntz'), converted, delivered) ->> column_name)
        IS NULL
    ) AS nulls_before,
    count(delivered) FILTER (len(failures) = 0 AND (converted ->> column_name) IS NULL)
        AS nulls_after
FROM shop_columns
LEFT JOIN judged_rows USING (source)
GROUP BY ALL
