WITH starting_history AS (
    SELECT * EXCLUDE (file_dt), NULL::TIMESTAMP AS effective_from, NULL::TIMESTAMP AS effective_to,
        NULL::VARCHAR AS deleted_flg
    FROM terminal_snapshots
    LIMIT 0
),
snapshot_days AS (SELECT DISTINCT file_dt AS day FROM terminal_snapshots)
SELECT * EXCLUDE (added_on) REPLACE (effective_to::VARCHAR AS effective_to)
FROM (${folded_snapshots})
