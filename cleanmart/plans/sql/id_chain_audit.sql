-- The size and shape of each group of linked ids.
WITH arcs(id, other) AS (
    SELECT id1, id2 FROM id_links UNION SELECT id2, id1 FROM id_links
), degrees AS (
    SELECT id, count(*) AS degree, count(*) FILTER (id < other) AS upward
    FROM arcs
    WHERE id <> other
    GROUP BY id
)
SELECT new_id, count(*) AS n_ids, sum(upward)::BIGINT AS n_links, max(degree) AS max_links,
    n_links >= n_ids AS has_cycle
FROM degrees
JOIN resolve_ids USING (id)
GROUP BY new_id
