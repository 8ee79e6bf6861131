WITH RECURSIVE links AS (${client_links}),
reached(client_id, other) AS (
    SELECT client_id, client_id FROM client_hist WHERE client_id IS NOT NULL
    UNION
    SELECT client_id, client_b FROM reached JOIN links ON client_a = other
)
SELECT client_id, min(other) AS ring_id, count(DISTINCT other) AS ring_size
FROM reached
GROUP BY client_id
