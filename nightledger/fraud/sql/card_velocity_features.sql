WITH pairs AS (
    SELECT m.card_num, m.trans_date, e.amt, e.terminal,
        e.oper_result IS NOT DISTINCT FROM 'SUCCESS' AS succeeded,
        date_diff('second', e.trans_date, m.trans_date) AS age
    FROM (SELECT DISTINCT card_num, trans_date FROM card_transactions) m
    JOIN card_transactions e ON e.card_num = m.card_num AND e.trans_date <= m.trans_date
),
moments AS (
    SELECT card_num, trans_date,
        count(*) FILTER (age BETWEEN 1 AND 1200) AS attempts_20m,
        count(*) FILTER (age BETWEEN 1 AND 1200 AND NOT succeeded) AS failures_20m,
        count(*) FILTER (age <= 3600 AND succeeded) AS successes_1h,
        coalesce(sum(amt) FILTER (age <= 3600 AND succeeded), 0)::DECIMAL(28, 2) AS amount_1h,
        count(DISTINCT terminal) FILTER (age <= 3600 AND succeeded) AS terminals_1h,
        min(age) FILTER (age > 0) AS idle_seconds
    FROM pairs
    GROUP BY card_num, trans_date
)
SELECT t.trans_id, m.*
FROM card_transactions t
JOIN moments m ON m.card_num = t.card_num AND m.trans_date = t.trans_date
