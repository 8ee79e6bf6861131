WITH settings(event_type, window_seconds) AS (
    VALUES (3, 900), (3, 1800), (3, 3600), (3, 7200), (4, 300), (4, 600), (4, 1200), (4, 2400)
),
judged AS (
    SELECT *, window_seconds AS city_seconds, window_seconds AS probing_seconds,
        DATE '9999-12-31' AS seen_through
    FROM card_transactions, settings
    WHERE oper_result = 'SUCCESS'
),
hits AS MATERIALIZED (
    SELECT * FROM (${card_verdicts})
    WHERE CASE event_type WHEN 3 THEN multi_city_hit ELSE probing_hit END
)
SELECT event_type::SMALLINT AS event_type, window_seconds, count(card_num) AS hits,
    count(DISTINCT card_num) AS cards, count(*) FILTER (disputed) AS disputed_hits
FROM settings
LEFT JOIN hits USING (event_type, window_seconds)
GROUP BY ALL
