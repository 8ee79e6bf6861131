-- Rules 3 and 4 for every success, with or without an owner.
WITH judged AS (
    SELECT *, 3600 AS city_seconds, 1200 AS probing_seconds, DATE '9999-12-31' AS seen_through
    FROM card_transactions
    WHERE oper_result = 'SUCCESS'
)
SELECT * FROM (${card_verdicts})
