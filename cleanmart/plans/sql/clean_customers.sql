-- The customers that break no rule.
SELECT * EXCLUDE (delivered, failures) FROM judged_customers WHERE len(failures) = 0
