-- Surviving payments with their date and time keys.
SELECT row_number() OVER (ORDER BY payment_id) AS payment_key, * EXCLUDE (payment_timestamp),
    {{date_key(payment_timestamp)}} AS payment_date_key,
    {{time_key(payment_timestamp)}} AS payment_time_key
FROM surviving_payments
