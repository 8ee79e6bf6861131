WITH judged AS (${standard_settings})
SELECT trans_id, card_num, amt, trans_date AS event_dt, passport, fio, phone
FROM (${card_verdicts})
WHERE probing_hit
