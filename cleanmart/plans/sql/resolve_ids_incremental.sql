-- The linked ids whose final id differs from the one that the links before July 2026 gave them.
WITH RECURSIVE earlier AS (
    SELECT * FROM id_links WHERE linked_at IS NULL OR linked_at < '2026-07-01'
), arcs(origin, target) AS (
    SELECT id1, id2 FROM earlier UNION SELECT id2, id1 FROM earlier
), ids(id) AS (
    SELECT DISTINCT origin FROM arcs WHERE origin IS NOT NULL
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
SELECT id, smallest.new_id AS previous_id, resolve_ids.new_id
FROM resolve_ids
LEFT JOIN smallest USING (id)
WHERE id IN (SELECT unnest([id1, id2]) FROM id_links)
    AND smallest.new_id IS DISTINCT FROM resolve_ids.new_id
