-- Orders, buyers, units and value by month, category, status and currency.
SELECT strftime(order_timestamp, '%Y-%m') AS year_month, category, status, o.currency,
    count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
    sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
FROM surviving_orders o
JOIN clean_products USING (product_id)
GROUP BY ALL
