-- Plays per genre and region.
SELECT genre, region, count(*) AS total_listens FROM genre_plays GROUP BY ALL
