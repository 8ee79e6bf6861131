WITH placed AS (
    SELECT *, oper_result IS DISTINCT FROM 'SUCCESS' AS failed,
        count(*) FILTER (oper_result = 'SUCCESS') OVER (
            PARTITION BY card_num
            ORDER BY trans_date, trans_id NULLS FIRST, amt NULLS FIRST, oper_result NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS successes_before
    FROM card_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
)
SELECT card_num,
    row_number() OVER (PARTITION BY card_num ORDER BY successes_before)::INTEGER AS streak_no,
    min(trans_date) FILTER (failed) AS started, max(trans_date) FILTER (failed) AS ended,
    count(*) FILTER (failed) AS failures, max(amt) FILTER (failed) AS max_amt,
    max(trans_date) FILTER (NOT failed) AS success_date, max(amt) FILTER (NOT failed) AS success_amt
FROM placed
GROUP BY card_num, successes_before
HAVING failures >= 3
