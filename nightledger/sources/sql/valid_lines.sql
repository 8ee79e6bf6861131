-- The typed transaction of every valid line.
SELECT nullif(f[1], '') AS trans_id, try_cast(f[2] AS TIMESTAMP) AS trans_date,
    nullif(f[4], '') AS card_num, nullif(f[5], '') AS oper_type,
    try_cast(replace(f[3], ',', '.') AS DECIMAL(18, 2)) AS amt, nullif(f[6], '') AS oper_result,
    nullif(f[7], '') AS terminal, file_dt AS load_dt, line_id
FROM (${checked_lines})
WHERE reason IS NULL
