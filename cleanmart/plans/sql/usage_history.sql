-- The mean target of each series and valid month.
SELECT series_id, make_date(year, month, 1) AS ds, y
FROM (
    SELECT series_id, year, month, avg(target) AS y
    FROM monthly_usage
    WHERE series_id IS NOT NULL AND target IS NOT NULL
        AND year BETWEEN 1900 AND 2199 AND month BETWEEN 1 AND 12
    GROUP BY ALL
)
