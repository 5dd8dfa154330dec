-- Each id with the smallest id it can reach.
SELECT id, new_id FROM id_chain_hops
