-- Summary statistics of the usage table's numbers.
WITH numbers AS (
    SELECT unnest(['year', 'month', 'c1', 'cat1', 'target']) AS column_name,
        unnest([year, month, c1, cat1, target]::DOUBLE[]) AS value
    FROM monthly_usage
)
SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (VALUES ('year'), ('month'), ('c1'), ('cat1'), ('target')) t(column_name)
LEFT JOIN (SELECT * FROM numbers WHERE isfinite(value)) USING (column_name)
GROUP BY column_name
