WITH days AS (
    SELECT folder, file_dt,
        concat_ws(',',
            CASE WHEN NOT bool_or(feed = 'passport_blacklist') THEN 'passport_blacklist' END,
            CASE WHEN NOT bool_or(feed = 'terminals') THEN 'terminals' END,
            CASE WHEN NOT bool_or(feed = 'transactions') THEN 'transactions' END) AS missing
    FROM (${file_manifest})
    WHERE status <> 'ignored'
    GROUP BY folder, file_dt
),
decided AS (
    SELECT *,
        CASE
            WHEN missing <> '' THEN 'incomplete'
            WHEN EXISTS (
                SELECT 1 FROM days e
                WHERE e.folder = d.folder AND e.file_dt < d.file_dt AND e.missing <> ''
            ) THEN 'blocked'
            WHEN file_dt <= DATE '2024-03-28' THEN 'already_loaded'
            ELSE 'admitted'
        END AS status
    FROM days d
)
SELECT *,
    CASE WHEN status = 'admitted'
        THEN row_number() OVER (PARTITION BY folder, status ORDER BY file_dt)::INTEGER
    END AS load_order
FROM decided
