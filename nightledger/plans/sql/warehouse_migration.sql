WITH versions AS (
    SELECT 'accounts' AS name, account_num AS entity, effective_from, effective_to, deleted_flg
    FROM account_hist
    UNION ALL SELECT 'cards', card_num, effective_from, effective_to, deleted_flg FROM card_hist
    UNION ALL SELECT 'clients', client_id, effective_from, effective_to, deleted_flg FROM client_hist
    UNION ALL
    SELECT 'terminals', terminal_id, effective_from, effective_to, deleted_flg FROM terminal_hist
)
SELECT 'transactions' AS table_name, trans_date::DATE AS business_dt, count(*) AS row_count,
    count(DISTINCT trans_id) AS key_count, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amount,
    NULL::BIGINT AS current_versions
FROM card_transactions GROUP BY 2
UNION ALL
SELECT name, effective_from::DATE, count(*), count(DISTINCT entity), NULL,
    count(*) FILTER (WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '9999-12-31')
FROM versions GROUP BY 1, 2
UNION ALL
SELECT 'passport_blacklist', entry_dt, count(*), count(DISTINCT passport_num), NULL, NULL
FROM (${blacklist_entries}) WHERE entry_dt <= DATE '2024-03-28' GROUP BY 2
