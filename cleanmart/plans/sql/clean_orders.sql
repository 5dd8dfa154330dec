-- The orders that break no rule.
SELECT * EXCLUDE (delivered, failures) FROM judged_orders WHERE len(failures) = 0
