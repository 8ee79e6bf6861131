WITH bands AS (
    SELECT a.card_num, a.trans_date, list(e ORDER BY
        e.trans_date, e.trans_id NULLS FIRST, e.amt NULLS FIRST, e.oper_result NULLS FIRST) AS band
    FROM (
        SELECT DISTINCT card_num, trans_date FROM card_transactions WHERE oper_result = 'SUCCESS'
    ) a
    JOIN card_transactions e ON e.card_num = a.card_num
        AND date_diff('second', e.trans_date, a.trans_date) BETWEEN 1 AND 1200
    GROUP BY a.card_num, a.trans_date
)
SELECT card_num, trans_date, n::INTEGER AS recency, len(band) AS attempts,
    band[-n].trans_id AS attempt_id, band[-n].trans_date AS attempt_date,
    band[-n].amt AS attempt_amt, band[-n].oper_result AS attempt_result,
    coalesce(band[-n - 1].amt, band[-n].amt::DECIMAL(19, 2) + 1)::DECIMAL(19, 2) AS prev_amt
FROM bands, range(1, 4) latest(n)
WHERE len(band) >= 3
