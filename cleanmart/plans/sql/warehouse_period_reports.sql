-- Five sales reports on the order facts of 2026.
WITH period AS (
    SELECT * FROM fact_orders JOIN dim_date ON date_key = order_date_key WHERE year = 2026
)
(
    SELECT 'top_customers' AS report, customer_key AS item_key, full_name AS name,
        sum(total_amount) AS value, CAST(NULL AS DATE) AS last_order_date
    FROM period JOIN dim_customer USING (customer_key)
    GROUP BY customer_key, customer_id, full_name
    ORDER BY round(value, 4) DESC, customer_id
    LIMIT 10
)
UNION ALL
SELECT 'monthly_revenue', year * 100 + month, NULL, sum(total_amount), NULL
FROM period GROUP BY year, month
UNION ALL (
    SELECT 'popular_products', product_key, product_name, sum(quantity), NULL
    FROM period JOIN dim_product USING (product_key)
    GROUP BY product_key, product_id, product_name
    ORDER BY sum(quantity) DESC, product_id
    LIMIT 15
)
UNION ALL (
    SELECT 'top_buyers_last_order', customer_key, full_name, count(*), max(full_date)
    FROM period JOIN dim_customer USING (customer_key)
    GROUP BY customer_key, customer_id, full_name
    ORDER BY count(*) DESC, customer_id
    LIMIT 5
)
UNION ALL
SELECT 'customers_without_orders', customer_key, full_name, NULL, NULL
FROM dim_customer WHERE customer_key NOT IN (SELECT customer_key FROM period)
