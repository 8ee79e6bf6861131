WITH placed AS (
    SELECT *, min(trans_date) FILTER (disputed) OVER (PARTITION BY card_num) AS first_dispute
    FROM card_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
)
SELECT terminal, count(DISTINCT card_num) AS cards,
    count(DISTINCT card_num) FILTER (
        date_diff('second', trans_date, first_dispute) BETWEEN 1 AND 1209600
    ) AS victim_cards,
    victim_cards / cards AS victim_share
FROM placed
WHERE oper_result = 'SUCCESS' AND terminal IS NOT NULL
GROUP BY terminal
HAVING victim_cards >= 3
