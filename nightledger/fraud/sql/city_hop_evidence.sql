WITH sightings AS (
    SELECT DISTINCT card_num, trans_date, terminal_city AS city FROM (${located_successes})
)
SELECT s.*, e.trans_date AS previous_date, e.city AS previous_city,
    date_diff('second', e.trans_date, s.trans_date) AS gap_seconds
FROM sightings s
JOIN sightings e ON e.card_num = s.card_num AND e.city <> s.city
WHERE gap_seconds BETWEEN 0 AND 3600
QUALIFY row_number() OVER (
    PARTITION BY s.card_num, s.trans_date, s.city ORDER BY e.trans_date DESC, e.city
) = 1
