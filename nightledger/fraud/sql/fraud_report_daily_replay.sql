WITH judged AS (
    SELECT * REPLACE (trans_date::DATE AS seen_through) FROM (${standard_settings})
    WHERE trans_date::DATE IN (SELECT load_dt FROM card_transactions)
        AND load_dt <= trans_date::DATE
)
SELECT * FROM (${judged_findings})
