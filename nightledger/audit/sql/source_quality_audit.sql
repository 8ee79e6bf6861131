WITH source AS (${source_states}),
keyed AS (
    SELECT *, CASE dimension WHEN 'cards' THEN state.account_num ELSE state.client END AS parent,
        CASE dimension WHEN 'cards' THEN 'accounts' WHEN 'accounts' THEN 'clients' END
            AS parent_table,
        count(*) OVER same_key AS copies, count(DISTINCT state) OVER same_key AS variants
    FROM source
    WHERE entity_key IS NOT NULL
    WINDOW same_key AS (PARTITION BY dimension, entity_key)
),
faults AS (
    SELECT dimension, '' AS entity_key, 'null_key' AS problem FROM source WHERE entity_key IS NULL
    UNION ALL
    SELECT dimension, entity_key, if(variants = 1, 'repeated_key', 'conflicting_key')
    FROM keyed WHERE copies > 1
    UNION ALL
    SELECT dimension, entity_key, 'no_stamp' FROM keyed WHERE start_dt IS NULL
    UNION ALL
    SELECT dimension, entity_key, if(parent IS NULL, 'no_parent', 'orphan')
    FROM keyed k
    WHERE parent_table IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM source p WHERE p.dimension = k.parent_table AND p.entity_key = k.parent
    )
)
SELECT *, count(*) AS row_count FROM faults GROUP BY ALL
