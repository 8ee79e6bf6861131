WITH versions AS (
    SELECT *, coalesce(effective_from <= effective_to, false) AS sound
    FROM (${all_versions})
    WHERE entity_key IS NOT NULL
),
ordered AS (
    SELECT *, max(effective_to) OVER (
        PARTITION BY dimension, entity_key, sound ORDER BY effective_from, effective_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM versions
)
SELECT dimension, entity_key, count(*) AS versions,
    count(*) FILTER (effective_to = TIMESTAMP '9999-12-31') AS open_versions,
    count(*) FILTER (NOT sound) AS bad_intervals,
    count(*) FILTER (sound AND effective_from <= reach) AS overlap_count,
    count(*) FILTER (sound AND effective_from > reach + INTERVAL 1 SECOND) AS gap_count
FROM ordered
GROUP BY dimension, entity_key
HAVING open_versions <> 1 OR bad_intervals > 0 OR overlap_count > 0 OR gap_count > 0
