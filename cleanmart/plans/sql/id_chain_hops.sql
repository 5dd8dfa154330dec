-- Each id with the smallest id it can reach and the fewest links to there, found by passing every
-- improvement on to the neighbours.
WITH RECURSIVE arcs(origin, target) AS (
    SELECT id1, id2 FROM id_links UNION SELECT id2, id1 FROM id_links
), ids(id) AS (
    SELECT origin FROM arcs UNION SELECT customer_id FROM shop_customers
), best(id, way) USING KEY (id) AS (
    SELECT id, [id, 0] FROM ids WHERE id IS NOT NULL
    UNION ALL
    SELECT a.target, min([changed.way[1], changed.way[2] + 1])
    FROM best changed
    JOIN arcs a ON a.origin = changed.id
    JOIN recurring.best known ON known.id = a.target
    WHERE [changed.way[1], changed.way[2] + 1] < known.way
    GROUP BY a.target
)
SELECT id, way[1] AS new_id, way[2]::INTEGER AS hops FROM best
