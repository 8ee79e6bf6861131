-- The source-fed histories after one merge. The enclosing statement defines the `incoming` rows.
WITH stored AS (${version_states}),
present AS (${source_states}),
held AS (SELECT * FROM stored WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '9999-12-31'),
grown AS (
    SELECT * FROM stored
    UNION ALL
    SELECT DISTINCT dimension, entity_key, state, start_dt, TIMESTAMP '9999-12-31', 'N'
    FROM incoming i
    WHERE entity_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM held h
        WHERE h.dimension = i.dimension AND h.state IS NOT DISTINCT FROM i.state
    )
    UNION ALL
    SELECT dimension, entity_key, state, TIMESTAMP '2024-04-05 02:30:00', effective_to, 'Y'
    FROM held h
    WHERE entity_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM present p WHERE p.dimension = h.dimension AND p.entity_key = h.entity_key
    )
)
SELECT dimension, unnest(state), effective_from, coalesce((
    SELECT min(later.effective_from) - INTERVAL 1 SECOND FROM grown later
    WHERE later.dimension = v.dimension AND later.entity_key = v.entity_key
        AND v.effective_to = TIMESTAMP '9999-12-31' AND later.effective_to = v.effective_to
        AND later.effective_from > v.effective_from
), effective_to)::VARCHAR AS effective_to, deleted_flg
FROM grown v
