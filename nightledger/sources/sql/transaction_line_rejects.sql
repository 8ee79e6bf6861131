SELECT line_id, file_dt, reason, line
FROM (${checked_lines})
WHERE reason IS NOT NULL
