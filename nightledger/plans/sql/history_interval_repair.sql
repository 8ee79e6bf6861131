WITH versions AS (${all_versions}),
ended AS (
    SELECT dimension, entity_key, effective_from, deleted_flg, effective_to::VARCHAR AS old_to,
        coalesce((
            SELECT min(later.effective_from) - INTERVAL 1 SECOND FROM versions later
            WHERE later.dimension = v.dimension AND later.entity_key = v.entity_key
                AND later.effective_from > v.effective_from
        ), TIMESTAMP '9999-12-31')::VARCHAR AS new_to
    FROM versions v
    WHERE entity_key IS NOT NULL AND effective_from IS NOT NULL
)
SELECT * FROM ended WHERE old_to <> new_to
