WITH RECURSIVE stamps AS (SELECT dimension, start_dt FROM (${source_rows})),
runs(run_no, dimension, old_mark, rows_extracted, new_mark) AS (
    SELECT 0, dimension, NULL::TIMESTAMP, 0::BIGINT,
        CASE WHEN dimension <> 'clients' THEN TIMESTAMP '2024-03-29 02:00:00' END
    FROM unnest(['accounts', 'cards', 'clients']) sources(dimension)
    UNION ALL
    SELECT r.run_no + 1, r.dimension, r.new_mark, count(s.dimension),
        coalesce(max(s.start_dt), r.new_mark)
    FROM runs r
    LEFT JOIN stamps s
        ON s.dimension = r.dimension AND (r.new_mark IS NULL OR s.start_dt > r.new_mark)
    WHERE r.run_no < 2
    GROUP BY r.run_no, r.dimension, r.new_mark
)
SELECT * FROM runs WHERE run_no > 0
