-- Terminal history after merging snapshots one day at a time, with the day that added each version.
-- The enclosing statement defines `starting_history` and `snapshot_days(day)`.
WITH RECURSIVE steps AS (SELECT day, row_number() OVER (ORDER BY day) AS step FROM snapshot_days),
listed AS (
    SELECT DISTINCT step, day,
        struct_pack(terminal_id, terminal_type, terminal_city, terminal_address) AS state
    FROM terminal_snapshots JOIN steps ON day = file_dt
    WHERE terminal_id IS NOT NULL
),
folded(step, state, effective_from, effective_to, deleted_flg, added_on) AS (
    (
        SELECT 0::BIGINT, struct_pack(terminal_id, terminal_type, terminal_city, terminal_address),
            effective_from, effective_to, deleted_flg, NULL::DATE
        FROM starting_history
        -- A row without a flag keeps the recursion going while the history is empty.
        UNION ALL SELECT 0, NULL, NULL, NULL, NULL, NULL
    )
    UNION ALL (
        WITH today AS (SELECT * FROM steps WHERE step = (SELECT max(step) + 1 FROM folded)),
        snapshot AS (SELECT * FROM listed WHERE step IN (SELECT step FROM today)),
        held AS (
            SELECT * FROM folded
            WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '9999-12-31'
                AND state.terminal_id IS NOT NULL
        ),
        grown AS (
            SELECT today.step, f.* EXCLUDE (step) FROM folded f, today
            UNION ALL
            SELECT step, state, day::TIMESTAMP, TIMESTAMP '9999-12-31', 'N', day
            FROM snapshot s
            WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.state IS NOT DISTINCT FROM s.state)
            UNION ALL
            SELECT today.step, state, day::TIMESTAMP, effective_to, 'Y', day
            FROM held, today
            WHERE state.terminal_id NOT IN (SELECT state.terminal_id FROM snapshot)
        )
        SELECT * REPLACE (coalesce((
            SELECT min(later.effective_from) - INTERVAL 1 SECOND FROM grown later
            WHERE later.state.terminal_id = v.state.terminal_id
                AND v.effective_to = TIMESTAMP '9999-12-31' AND later.effective_to = v.effective_to
                AND later.effective_from > v.effective_from
        ), effective_to) AS effective_to)
        FROM grown v
    )
)
SELECT unnest(state), effective_from, effective_to, deleted_flg, added_on
FROM folded
WHERE step = (SELECT count(*) FROM steps) AND deleted_flg IS NOT NULL
