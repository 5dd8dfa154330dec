-- Each series' history and the twelve months after it.
SELECT *, false AS is_future FROM usage_history
UNION ALL
SELECT series_id, (max(ds) + to_months(unnest(range(1, 13))))::DATE, NULL, true
FROM usage_history
GROUP BY series_id
