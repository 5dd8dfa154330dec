-- The distinct bad values per column and rule.
SELECT source, column_name, check_name, failure_case, count(*) AS n_rows
FROM failure_cases
GROUP BY ALL
