WITH judged AS (
    SELECT * FROM (${standard_settings})
    WHERE trans_date::DATE IN (SELECT load_dt FROM card_transactions)
)
SELECT * FROM (${judged_findings})
