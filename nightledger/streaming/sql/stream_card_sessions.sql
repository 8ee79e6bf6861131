WITH spaced AS (
    SELECT *, date_diff('second', lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date),
        trans_date) AS idle_seconds
    FROM card_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (idle_seconds > 1200)
        OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no
    FROM spaced
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end,
    count(*) AS attempts, count(*) FILTER (oper_result IS DISTINCT FROM 'SUCCESS') AS failures,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS amount
FROM numbered
GROUP BY card_num, session_no
