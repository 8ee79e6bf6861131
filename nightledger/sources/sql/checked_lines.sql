-- Every line that is neither empty nor a header, with its fields and its first fault.
SELECT *,
    CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            IS DISTINCT FROM f[2] OR length(f[2]) <> 19 OR f[2] LIKE '0000%' THEN 'bad_time'
        WHEN f[3] <> '' AND NOT regexp_full_match(f[3], '-?[0-9]{1,16}(,[0-9][0-9]?)?')
            THEN 'bad_amount'
        WHEN length(f[1]) > 11 OR length(f[4]) > 20 OR length(f[5]) > 8 OR length(f[6]) > 8
            OR length(f[7]) > 6 THEN 'too_long'
    END AS reason
FROM (SELECT *, string_split(line, ';') AS f FROM transaction_lines)
WHERE line <> '' AND f[2] IS DISTINCT FROM 'transaction_date'
