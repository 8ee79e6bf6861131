WITH located AS (
    SELECT *, (
        SELECT count(DISTINCT terminal_city) FROM terminal_hist h
        WHERE h.terminal_id = t.terminal AND h.deleted_flg = 'N'
            AND t.trans_date BETWEEN h.effective_from AND h.effective_to
    ) AS cities
    FROM card_transactions t
)
SELECT load_dt, count(*) AS transactions, count(*) - count(trans_date) AS no_time,
    count(*) - count(card_num) AS no_card,
    count(*) FILTER (card_num LIKE ' %' OR card_num LIKE '% ') AS padded_card,
    count(*) FILTER (regexp_full_match(oper_result, '(?i) *success *') AND oper_result <> 'SUCCESS')
        AS misspelt_success,
    count(*) - count(amt) AS no_amount, count(*) FILTER (cities = 0) AS no_city,
    count(*) FILTER (cities > 1) AS ambiguous_city
FROM located
GROUP BY load_dt
