-- Each series' correlation of c1 and of cat1 with the target.
WITH pairs AS (
    SELECT series_id, 'c1' AS feature, if(isfinite(c1), c1, NULL) AS x, target FROM monthly_usage
    UNION ALL SELECT series_id, 'cat1', cat1, target FROM monthly_usage
), fitted AS (
    SELECT series_id, feature, count(x + target) AS n_pairs, corr(x, target) AS r
    FROM pairs
    WHERE series_id IS NOT NULL
    GROUP BY ALL
)
SELECT series_id, feature, n_pairs, CASE WHEN isfinite(r) THEN {{snap(r)}} END AS correlation
FROM fitted
