SELECT trans_id, count(*) AS row_count,
    count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) AS variants,
    min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt
FROM card_transactions
WHERE trans_id IS NOT NULL
GROUP BY trans_id
HAVING count(*) >= 2
