WITH winners AS (
    SELECT * FROM (${valid_lines})
    WHERE trans_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY load_dt DESC, line_id DESC) = 1
)
SELECT * EXCLUDE (disputed), 'kept' AS outcome
FROM card_transactions t
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.trans_id = t.trans_id)
UNION ALL
SELECT * EXCLUDE (line_id),
    if(trans_id IN (SELECT trans_id FROM card_transactions), 'updated', 'inserted')
FROM winners
