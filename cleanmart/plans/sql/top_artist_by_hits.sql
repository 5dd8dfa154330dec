-- The artist name with the most hits.
SELECT name AS artist, count(DISTINCT song_id) AS top_songs
FROM hit_songs
LEFT JOIN (SELECT * FROM song_artists SEMI JOIN songs USING (song_id)) USING (song_id)
LEFT JOIN artists USING (artist_id)
GROUP BY ALL
ORDER BY top_songs DESC, artist NULLS LAST
LIMIT 1
