SELECT dimension, unnest(state), start_dt AS effective_from,
    '9999-12-31 00:00:00' AS effective_to, 'N' AS deleted_flg
FROM (SELECT DISTINCT * FROM (${source_states}))
WHERE entity_key IS NOT NULL
