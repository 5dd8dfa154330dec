-- The songs in the top fifth by plays.
SELECT song_id, count(listen_time) AS plays,
    percent_rank() OVER (ORDER BY count(listen_time) DESC) AS pct_rank
FROM listening_logs
GROUP BY song_id
QUALIFY pct_rank <= 0.2 AND song_id IS NOT NULL
