SELECT terminal,
    time_bucket(INTERVAL 15 MINUTE, trans_date) - to_minutes(15 * back) AS window_start,
    count(*) AS attempts, count(*) FILTER (oper_result IS DISTINCT FROM 'SUCCESS') AS failures,
    coalesce(sum(amt) FILTER (oper_result IS DISTINCT FROM 'SUCCESS'), 0)::DECIMAL(28, 2)
        AS failed_amount
FROM card_transactions, range(4) quarters(back)
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY terminal, window_start
HAVING failures >= 3 AND failures >= attempts / 2
