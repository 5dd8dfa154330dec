-- Plays per month.
SELECT strftime(listen_time, '%Y-%m') AS year_month, count(song_id) AS total_listens
FROM listening_logs
GROUP BY ALL
