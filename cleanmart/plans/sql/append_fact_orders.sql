-- The order facts, keyed load by load.
SELECT * REPLACE (row_number() OVER (ORDER BY load_number, order_id) AS order_key)
FROM (SELECT *, if(order_date_key < 20260701, 1, 2) AS load_number FROM fact_orders)
