-- The usage rows with gaps in c1 filled by their series' mean.
SELECT series_id, year, month, coalesce(known, avg(known) OVER (PARTITION BY series_id)) AS c1,
    cat1, target, known IS NULL AS was_missing
FROM (SELECT *, if(isfinite(c1), c1, NULL) AS known FROM monthly_usage)
