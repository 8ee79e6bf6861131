-- The findings of the admitted days, judged after the night's merges and loads.
WITH starting_history AS MATERIALIZED (SELECT * FROM terminal_hist),
snapshot_days AS MATERIALIZED (${admitted_days}),
merged_sources AS MATERIALIZED (
    SELECT * REPLACE (effective_to::TIMESTAMP AS effective_to) FROM (${incremental_merge})
),
merged_terminals AS MATERIALIZED (${folded_snapshots}),
loaded_transactions AS MATERIALIZED (
    SELECT * FROM card_transactions
    UNION ALL BY NAME
    SELECT * FROM (${transaction_file_load}) WHERE load_dt IN (SELECT day FROM snapshot_days)
),
loaded_drops AS MATERIALIZED (
    SELECT * FROM blacklist_drops
    WHERE file_dt <= DATE '2024-03-28' OR file_dt IN (SELECT day FROM snapshot_days)
)
SELECT * FROM (
    -- The updated tables take the names of the stored ones, so the rules apply unchanged.
    WITH card_hist AS (SELECT * FROM merged_sources WHERE dimension = 'cards'),
    account_hist AS (SELECT * FROM merged_sources WHERE dimension = 'accounts'),
    client_hist AS (SELECT * FROM merged_sources WHERE dimension = 'clients'),
    terminal_hist AS (SELECT * FROM merged_terminals),
    card_transactions AS (SELECT * FROM loaded_transactions),
    blacklist_drops AS (SELECT * FROM loaded_drops),
    judged AS (
        SELECT * FROM (${standard_settings})
        WHERE trans_date::DATE IN (SELECT day FROM snapshot_days)
    )
    SELECT * FROM (${judged_findings})
)
