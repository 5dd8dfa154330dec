-- The five most played albums of each genre.
SELECT genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY count(*) DESC, album NULLS LAST, artist NULLS LAST
    )::INTEGER AS place,
    album, artist, count(*) AS listens
FROM genre_plays
WHERE listen_time IS NOT NULL
GROUP BY genre, album, artist
QUALIFY place <= 5
