WITH located AS (
    SELECT * FROM terminal_hist
    WHERE deleted_flg = 'N' AND terminal_id IS NOT NULL AND terminal_city IS NOT NULL
        AND effective_from <= effective_to
),
openings AS (
    SELECT * FROM located v
    WHERE NOT EXISTS (
        SELECT 1 FROM located e
        WHERE e.terminal_id = v.terminal_id AND e.terminal_city = v.terminal_city
            AND e.effective_from < v.effective_from
            AND e.effective_to >= v.effective_from - INTERVAL 1 SECOND
    )
),
assigned AS (
    SELECT *, (
        SELECT max(o.effective_from) FROM openings o
        WHERE o.terminal_id = v.terminal_id AND o.terminal_city = v.terminal_city
            AND o.effective_from <= v.effective_from
    ) AS stay_from
    FROM located v
)
SELECT terminal_id, terminal_city, stay_from, max(effective_to)::VARCHAR AS stay_to,
    count(*) AS versions
FROM assigned
GROUP BY ALL
