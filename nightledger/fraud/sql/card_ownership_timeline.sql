SELECT c.card_num, c.account_num, a.valid_to AS acc_valid_to, a.deleted_flg AS acc_deleted_flg,
    p.client_id, p.passport_num,
    greatest(c.effective_from, a.effective_from, p.effective_from) AS period_from,
    least(c.effective_to, a.effective_to, p.effective_to)::VARCHAR AS period_to
FROM card_hist c
JOIN account_hist a ON a.account_num = c.account_num AND a.effective_from IS NOT NULL
JOIN client_hist p ON p.client_id = a.client AND p.effective_from IS NOT NULL
WHERE c.deleted_flg = 'N' AND p.deleted_flg = 'N' AND c.effective_from IS NOT NULL
    AND period_from <= least(c.effective_to, a.effective_to, p.effective_to)
