SELECT (3 - grouping(terminal_city) - grouping(terminal_type) - grouping(trans_dt))::INTEGER
        AS detail_level,
    terminal_city, terminal_type, trans_dt, count(*) AS transactions,
    count(*) FILTER (oper_result IS DISTINCT FROM 'SUCCESS') AS failures,
    count(DISTINCT card_num) AS cards,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS turnover
FROM (SELECT *, trans_date::DATE AS trans_dt FROM (${transaction_wide_mart}))
GROUP BY ROLLUP (terminal_city, terminal_type, trans_dt)
