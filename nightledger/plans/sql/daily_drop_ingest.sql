WITH starting_history AS (SELECT * FROM terminal_hist),
snapshot_days AS (${admitted_days}),
merged AS MATERIALIZED (${folded_snapshots}),
lines AS (${checked_lines}),
entries AS (${blacklist_entries})
SELECT day AS load_dt, 'transactions' AS feed,
    (SELECT count(*) FROM lines WHERE file_dt = day) AS rows_read,
    (SELECT count(*) FROM lines WHERE file_dt = day AND reason IS NULL) AS rows_written
FROM snapshot_days
UNION ALL
SELECT day, 'passport_blacklist',
    (SELECT count(*) FROM blacklist_drops WHERE file_dt = day),
    (SELECT count(*) FROM entries WHERE entry_dt = day)
FROM snapshot_days
UNION ALL
SELECT day, 'terminals',
    (SELECT count(*) FROM terminal_snapshots WHERE file_dt = day),
    (SELECT count(*) FROM merged WHERE added_on = day)
FROM snapshot_days
