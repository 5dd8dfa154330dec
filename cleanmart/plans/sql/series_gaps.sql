-- Each series' span with the months that it lacks, and the months whose rows disagree.
WITH months AS (
    SELECT series_id, year, month, count(DISTINCT target) > 1 AS conflicting
    FROM monthly_usage
    WHERE series_id IS NOT NULL AND target IS NOT NULL
        AND year BETWEEN 1900 AND 2199 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), steps AS (
    SELECT *, 12 * year + month - 1
        - lag(12 * year + month) OVER (PARTITION BY series_id ORDER BY year, month) AS gap
    FROM months
)
SELECT series_id,
    min(make_date(year, month, 1)) AS first_ds,
    max(make_date(year, month, 1)) AS last_ds,
    count(*) AS n_months,
    coalesce(sum(gap), 0)::BIGINT AS n_missing,
    coalesce(max(gap), 0)::INTEGER AS longest_gap,
    count(*) FILTER (conflicting) AS n_conflicting
FROM steps
GROUP BY series_id
