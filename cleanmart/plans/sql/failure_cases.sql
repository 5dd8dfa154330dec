-- One row per rejected row and rule that it breaks.
SELECT source, record_id, f.column_name, f.check_name, delivered ->> f.column_name AS failure_case
FROM (SELECT *, unnest(failures) AS f FROM judged_rows)
