-- Customer ids grouped by shared emails and phones.
WITH RECURSIVE ids(id) AS (
    SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL
), contacts(id, contact) AS (
    SELECT customer_id, e.email FROM shop_customers c JOIN normalize_emails e ON raw_email = c.email
    UNION
    SELECT customer_id, p.phone FROM shop_customers c JOIN normalize_phones p ON raw_phone = c.phone
), neighbours AS (
    SELECT id, min(id) OVER (PARTITION BY contact) AS other FROM contacts WHERE contact IS NOT NULL
), arcs(origin, target) AS (
    SELECT id, other FROM neighbours UNION SELECT other, id FROM neighbours
), smallest(id, new_id) USING KEY (id) AS (
    SELECT id, id FROM ids
    UNION ALL
    SELECT a.target, min(changed.new_id)
    FROM smallest changed
    JOIN arcs a ON a.origin = changed.id
    JOIN recurring.smallest known ON known.id = a.target
    WHERE changed.new_id < known.new_id
    GROUP BY a.target
)
SELECT id AS customer_id, new_id, count(*) OVER (PARTITION BY new_id) AS group_size FROM smallest
