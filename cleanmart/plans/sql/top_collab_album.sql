-- The album with the most songs by several artists.
SELECT album_title AS album, name AS artist, count(*) AS collab_count
FROM songs
JOIN artists ON artists.artist_id = album_artist_id
WHERE (SELECT count(DISTINCT c.artist_id) FROM song_artists c WHERE c.song_id = songs.song_id) > 1
GROUP BY ALL
ORDER BY collab_count DESC, album NULLS LAST, artist NULLS LAST
LIMIT 1
