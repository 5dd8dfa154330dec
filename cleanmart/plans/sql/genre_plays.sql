-- Each log row once per genre entry of its song, with its album and main artist.
SELECT genre, listen_time, region, album_title AS album, artists.name AS artist
FROM listening_logs
JOIN (SELECT *, unnest(genres) AS genre FROM songs) USING (song_id)
LEFT JOIN artists ON artist_id = album_artist_id
WHERE genre IS NOT NULL
