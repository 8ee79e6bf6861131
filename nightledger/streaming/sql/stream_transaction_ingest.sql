SELECT l.file_dt, count(v.line_id) AS loaded, count(r.line_id) AS rejected,
    count(*) - loaded - rejected AS skipped, coalesce(sum(v.amt), 0)::DECIMAL(28, 2) AS amount
FROM transaction_lines l
LEFT JOIN (${valid_lines}) v ON v.line_id = l.line_id
LEFT JOIN (${transaction_line_rejects}) r ON r.line_id = l.line_id
GROUP BY l.file_dt
