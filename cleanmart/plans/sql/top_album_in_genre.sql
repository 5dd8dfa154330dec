-- The album with the most Rock plays.
SELECT album, artist AS name, count(listen_time) AS listens
FROM genre_plays
WHERE genre = 'Rock'
GROUP BY ALL
ORDER BY listens DESC, album NULLS LAST, name NULLS LAST
LIMIT 1
