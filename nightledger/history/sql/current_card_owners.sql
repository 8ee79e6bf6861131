WITH present AS (
    SELECT * FROM (${all_versions})
    WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '9999-12-31'
)
SELECT DISTINCT c.card_num, c.account_num, a.account_num IS NOT NULL AS has_account, a.valid_to,
    p.client_id, p.passport_num, p.phone
FROM present c
LEFT JOIN present a ON a.dimension = 'accounts' AND a.account_num = c.account_num
LEFT JOIN present p ON p.client_id = a.client
WHERE c.card_num IS NOT NULL
