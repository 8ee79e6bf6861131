WITH RECURSIVE links AS (${client_links}),
walks(client_id, hops, origin) AS (
    SELECT client_id, 0, client_id FROM client_hist
    WHERE client_id IS NOT NULL
        AND passport_num IN (SELECT passport_num FROM (${blacklist_entries}))
    UNION
    SELECT client_b, hops + 1, origin FROM walks JOIN links ON client_a = client_id
    WHERE hops < (SELECT count(DISTINCT client_a) FROM links)
)
SELECT client_id, hops, origin AS nearest_listed
FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, origin) = 1
