SELECT file_dt AS load_dt, count(*) AS rows_read,
    count(*) FILTER (entry_ts = file_dt::TIMESTAMP) AS rows_written,
    count(*) FILTER (entry_ts IS DISTINCT FROM file_dt::TIMESTAMP) AS rows_skipped
FROM blacklist_drops
GROUP BY file_dt
