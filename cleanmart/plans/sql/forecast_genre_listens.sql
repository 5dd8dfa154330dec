-- Least-squares forecasts of each genre's monthly plays over the whole span of the log.
WITH counts AS (
    SELECT genre, date_trunc('month', listen_time) AS ds, count(*) AS n
    FROM genre_plays
    WHERE listen_time IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT genre, unnest((
        SELECT generate_series(
            date_trunc('month', min(listen_time)), max(listen_time), INTERVAL 1 MONTH
        )
        FROM listening_logs
    )) AS ds
    FROM (SELECT DISTINCT genre FROM counts)
), history AS (
    SELECT genre, ds, coalesce(n, 0) AS y FROM grid LEFT JOIN counts USING (genre, ds)
), centred AS (
    SELECT *, 12 * year(ds) + month(ds) AS t, t - avg(t) OVER (PARTITION BY genre, month(ds)) AS dt
    FROM history
), future AS (
    SELECT genre, sum(dt * y) / nullif(sum(dt * dt), 0) AS b,
        (max(ds) + to_months(unnest(range(1, 13))))::DATE AS ds
    FROM centred
    GROUP BY genre
    HAVING count(*) >= 24
), forecast AS (
    SELECT f.genre, f.ds, b, avg(y + b * date_diff('month', c.ds, f.ds)) AS value
    FROM future f
    LEFT JOIN centred c ON c.genre = f.genre AND month(c.ds) = month(f.ds)
    GROUP BY f.genre, f.ds, b
)
SELECT genre, ds, {{snap(value)}} AS yhat FROM forecast
