WITH parsed AS (
    SELECT folder, file_name, is_file,
        CASE
            WHEN regexp_full_match(file_name, '(?s)transactions.[0-9]{8}\.txt') THEN 'transactions'
            WHEN regexp_full_match(file_name, '(?s)terminals.[0-9]{8}\.xlsx') THEN 'terminals'
            WHEN regexp_full_match(file_name, '(?s)passport_blacklist.[0-9]{8}\.xlsx')
                THEN 'passport_blacklist'
        END AS feed,
        try_strptime(regexp_extract(file_name, '([0-9]{8})\.[a-z]+$', 1), '%d%m%Y')::DATE AS file_dt
    FROM landing_files
),
recognised AS (
    SELECT folder, file_name, feed, file_dt
    FROM parsed
    WHERE is_file AND feed IS NOT NULL AND year(file_dt) >= 1
)
SELECT f.folder, f.file_name, r.feed, r.file_dt,
    CASE
        WHEN r.feed IS NULL THEN 'ignored'
        WHEN EXISTS (
            SELECT 1 FROM recognised o
            WHERE o.folder = r.folder AND o.feed = r.feed AND o.file_dt = r.file_dt
                AND o.file_name > r.file_name
        ) THEN 'shadowed'
        ELSE 'chosen'
    END AS status
FROM landing_files f
LEFT JOIN recognised r ON r.folder = f.folder AND r.file_name = f.file_name
