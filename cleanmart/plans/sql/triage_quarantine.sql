-- Rejected payments that have a method and an amount other than error_amount.
SELECT delivered.*
FROM judged_payments
WHERE len(failures) > 0
    AND payment_method IS NOT NULL
    AND delivered.amount IS DISTINCT FROM 'error_amount'
