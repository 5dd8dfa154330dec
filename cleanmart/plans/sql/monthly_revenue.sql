-- Order value per month.
SELECT year(order_timestamp)::INTEGER AS year, month(order_timestamp)::INTEGER AS month,
    sum(total_amount) AS revenue
FROM surviving_orders
GROUP BY ALL
