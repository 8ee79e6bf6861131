WITH starting_history AS (SELECT * FROM terminal_hist),
snapshot_days AS (
    SELECT DISTINCT file_dt AS day FROM terminal_snapshots WHERE file_dt > DATE '2024-03-28'
)
SELECT * EXCLUDE (added_on) REPLACE (effective_to::VARCHAR AS effective_to)
FROM (${folded_snapshots})
