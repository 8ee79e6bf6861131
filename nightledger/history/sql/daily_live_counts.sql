WITH versions AS (
    SELECT * FROM (${all_versions})
    WHERE entity_key IS NOT NULL AND effective_from IS NOT NULL
),
days AS (
    SELECT dimension, effective_from::DATE AS change_dt,
        count(*) FILTER (deleted_flg = 'N') AS versions_started,
        count(*) FILTER (deleted_flg = 'Y') AS deletions
    FROM versions
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT entity_key) FROM versions v
    WHERE v.dimension = d.dimension AND v.deleted_flg = 'N'
        AND d.change_dt + TIME '23:59:59' BETWEEN v.effective_from AND v.effective_to
) AS live_keys
FROM days d
