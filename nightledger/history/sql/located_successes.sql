-- Each successful transaction once per distinct known city of its terminal at its time.
SELECT t.*, place.terminal_city
FROM card_transactions t, LATERAL (
    SELECT DISTINCT terminal_city FROM terminal_hist h
    WHERE h.terminal_id = t.terminal AND h.deleted_flg = 'N' AND h.terminal_city IS NOT NULL
        AND t.trans_date BETWEEN h.effective_from AND h.effective_to
) place
WHERE t.oper_result = 'SUCCESS'
