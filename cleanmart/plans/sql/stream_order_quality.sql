-- Delivered orders per date, and those that break a rule other than uniqueness.
SELECT j.order_timestamp::DATE AS order_date, count(*) AS n_rows,
    count(*) FILTER (len([f FOR f IN failures IF f.check_name <> 'unique']) > 0) AS n_failed,
    100 * n_failed / n_rows AS failed_pct
FROM shop_orders o
JOIN judged_orders j ON j.delivered IS NOT DISTINCT FROM (
    o.order_id, o.customer_id, o.product_id, {{present(o.quantity)}}, {{present(o.unit_price)}},
    {{present(o.currency)}}, {{present(o.order_timestamp)}}, {{present(o.status)}}
)
GROUP BY 1
