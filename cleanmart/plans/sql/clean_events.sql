-- The events that break no rule.
SELECT * EXCLUDE (delivered, failures) FROM judged_events WHERE len(failures) = 0
