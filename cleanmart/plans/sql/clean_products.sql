-- The products that break no rule.
SELECT * EXCLUDE (delivered, failures) FROM judged_products WHERE len(failures) = 0
