WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM card_transactions WHERE oper_result = 'SUCCESS'
)
SELECT t.trans_id, t.trans_date, t.card_num, t.amt,
    CASE
        WHEN t.trans_date IS NULL THEN 'no_time'
        WHEN count(c.card_num) = 0 THEN 'unknown_card'
        WHEN count(*) FILTER (c.deleted_flg = 'N') = 0 THEN 'deleted_card'
        WHEN count(a.account_num) = 0 THEN 'no_account'
        ELSE 'no_client'
    END AS reason
FROM numbered t
LEFT JOIN card_hist c ON c.card_num = t.card_num
    AND t.trans_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN account_hist a ON a.account_num = c.account_num AND c.deleted_flg = 'N'
    AND t.trans_date BETWEEN a.effective_from AND a.effective_to
LEFT JOIN client_hist p ON p.client_id = a.client AND p.deleted_flg = 'N'
    AND t.trans_date BETWEEN p.effective_from AND p.effective_to
GROUP BY t.row_id, t.trans_id, t.trans_date, t.card_num, t.amt
HAVING count(p.client_id) = 0
