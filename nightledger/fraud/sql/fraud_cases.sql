WITH spaced AS (
    SELECT *, date_diff('second', lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date),
        trans_date) AS quiet_seconds
    FROM (${flagged_rows})
),
numbered AS (
    SELECT *, count(*) FILTER (quiet_seconds > 86400)
        OVER (PARTITION BY client_id ORDER BY trans_date) AS case_no
    FROM spaced
)
SELECT client_id, min(trans_date) AS opened, max(trans_date) AS closed, count(*) AS flagged_rows,
    count(DISTINCT card_num) AS cards, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amount,
    concat_ws(',', max('1') FILTER (passport_hit), max('2') FILTER (account_hit),
        max('3') FILTER (multi_city_hit), max('4') FILTER (probing_hit)) AS rules
FROM numbered
GROUP BY client_id, case_no
