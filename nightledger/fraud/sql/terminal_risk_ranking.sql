WITH flags AS MATERIALIZED (${transaction_rule_flags}),
totals AS (
    SELECT terminal_city, terminal, count(*) AS total_rows,
        count(*) FILTER (passport_hit OR account_hit OR multi_city_hit OR probing_hit)
            AS flagged_rows
    FROM flags t, LATERAL (
        SELECT DISTINCT terminal_city FROM terminal_hist h
        WHERE h.terminal_id = t.terminal AND h.deleted_flg = 'N' AND h.terminal_city IS NOT NULL
            AND t.trans_date BETWEEN h.effective_from AND h.effective_to
    )
    GROUP BY ALL
)
SELECT terminal_city,
    row_number() OVER (
        PARTITION BY terminal_city ORDER BY flagged_rows DESC, total_rows, terminal
    )::INTEGER AS city_rank,
    terminal, total_rows, flagged_rows, flagged_rows / total_rows AS flagged_share
FROM totals
WHERE flagged_rows > 0
QUALIFY city_rank <= 10
