-- The payments that break no rule.
SELECT * EXCLUDE (delivered, failures) FROM judged_payments WHERE len(failures) = 0
