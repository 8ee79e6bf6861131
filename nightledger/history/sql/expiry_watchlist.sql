WITH present AS (
    SELECT * FROM (${all_versions})
    WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '9999-12-31' AND entity_key IS NOT NULL
)
SELECT 'passport' AS kind, client_id, passport_num AS document, passport_valid_to AS expires, (
    SELECT count(DISTINCT c.card_num)
    FROM present a JOIN present c ON c.account_num = a.account_num
    WHERE a.client = p.client_id
) AS cards
FROM present p
WHERE passport_valid_to BETWEEN DATE '2024-03-29' AND DATE '2024-04-27'
UNION
SELECT 'account', client, account_num, valid_to, (
    SELECT count(DISTINCT c.card_num) FROM present c WHERE c.account_num = a.account_num
)
FROM present a
WHERE valid_to BETWEEN DATE '2024-03-29' AND DATE '2024-04-27'
