WITH days AS (
    SELECT file_dt, lag(file_dt) OVER (ORDER BY file_dt) AS previous_dt
    FROM (SELECT DISTINCT file_dt FROM terminal_snapshots)
),
states AS (
    SELECT file_dt, terminal_id,
        list_sort(list(DISTINCT [terminal_type, terminal_city, terminal_address])) AS state,
        list_sort(list(DISTINCT [terminal_city])) AS cities
    FROM terminal_snapshots
    WHERE terminal_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.file_dt, t.terminal_id, d.previous_dt,
    CASE WHEN o.state IS NULL THEN 'added' WHEN n.state IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    change_type = 'changed' AND o.cities IS DISTINCT FROM n.cities AS moved
FROM days d
JOIN (SELECT DISTINCT terminal_id FROM states) t ON d.previous_dt IS NOT NULL
LEFT JOIN states o ON o.terminal_id = t.terminal_id AND o.file_dt = d.previous_dt
LEFT JOIN states n ON n.terminal_id = t.terminal_id AND n.file_dt = d.file_dt
WHERE o.state IS DISTINCT FROM n.state
