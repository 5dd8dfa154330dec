-- Clean products, keyed in the order of their ids.
SELECT row_number() OVER (ORDER BY product_id) AS product_key,
    * REPLACE (is_active::INTEGER AS is_active),
    TIMESTAMP '2027-01-01' AS loaded_at
FROM clean_products
