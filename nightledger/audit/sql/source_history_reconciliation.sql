WITH source AS (
    SELECT dimension, entity_key, state,
        count(*) FILTER (start_dt > TIMESTAMP '2024-03-29 02:00:00') AS fresh_copies
    FROM (${source_states})
    GROUP BY ALL
),
held AS (
    SELECT DISTINCT dimension, entity_key, state, true AS in_history
    FROM (${version_states})
    WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '9999-12-31'
),
compared AS (
    SELECT coalesce(s.dimension, h.dimension) AS dimension,
        coalesce(s.entity_key, h.entity_key) AS entity_key, fresh_copies, in_history
    FROM source s
    FULL JOIN held h ON h.dimension = s.dimension AND h.state IS NOT DISTINCT FROM s.state
)
SELECT dimension, entity_key,
    CASE WHEN count(in_history) = 0 THEN 'missing_in_history'
         WHEN count(fresh_copies) = 0 THEN 'missing_in_source' ELSE 'different' END AS state,
    count(*) FILTER (fresh_copies = 0 AND in_history IS NULL) > 0 AS missed
FROM compared
WHERE entity_key IS NOT NULL
GROUP BY dimension, entity_key
HAVING count(*) FILTER (fresh_copies IS NULL OR in_history IS NULL) > 0
