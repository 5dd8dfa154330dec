-- Least-squares forecasts from one slope and twelve month effects.
WITH centred AS (
    SELECT *, 12 * year(ds) + month(ds) AS t,
        t - avg(t) OVER (PARTITION BY series_id, month(ds)) AS dt
    FROM usage_history
), future AS (
    SELECT series_id, sum(dt * y) / nullif(sum(dt * dt), 0) AS b,
        (max(ds) + to_months(unnest(range(1, 13))))::DATE AS ds
    FROM centred
    GROUP BY series_id
    HAVING count(*) >= 24
), forecast AS (
    SELECT f.series_id, f.ds, b, avg(y + b * date_diff('month', c.ds, f.ds)) AS value
    FROM future f
    LEFT JOIN centred c ON c.series_id = f.series_id AND month(c.ds) = month(f.ds)
    GROUP BY f.series_id, f.ds, b
)
SELECT series_id, ds, {{snap(b)}} AS slope, {{snap(value)}} AS yhat FROM forecast
