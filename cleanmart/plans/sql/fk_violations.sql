-- Ids that delivered rows refer to but no parent row has.
WITH dangling(child_table, fk_column, missing_id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id
    FROM shop_orders c ANTI JOIN shop_customers p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT 'shop_orders', 'product_id', product_id
    FROM shop_orders c ANTI JOIN shop_products p ON c.product_id = p.product_id
    UNION ALL
    SELECT 'shop_events', 'customer_id', customer_id
    FROM shop_events c ANTI JOIN shop_customers p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT 'shop_events', 'product_id', product_id
    FROM shop_events c ANTI JOIN shop_products p ON c.product_id = p.product_id
    UNION ALL
    SELECT 'shop_payments', 'order_id', order_id
    FROM shop_payments c ANTI JOIN shop_orders p ON c.order_id = p.order_id
    UNION ALL
    SELECT 'listening_logs', 'song_id', song_id
    FROM listening_logs c ANTI JOIN songs p ON c.song_id = p.song_id
    UNION ALL
    SELECT 'song_artists', 'song_id', song_id
    FROM song_artists c ANTI JOIN songs p ON c.song_id = p.song_id
    UNION ALL
    SELECT 'song_artists', 'artist_id', artist_id
    FROM song_artists c ANTI JOIN artists p ON c.artist_id = p.artist_id
    UNION ALL
    SELECT 'songs', 'album_artist_id', album_artist_id
    FROM songs c ANTI JOIN artists p ON c.album_artist_id = p.artist_id
)
SELECT *, count(*) AS n_rows FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
