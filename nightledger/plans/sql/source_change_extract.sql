SELECT * EXCLUDE (start_dt), start_dt
FROM (${source_rows})
WHERE start_dt > TIMESTAMP '2024-03-29 02:00:00'
