SELECT trans_id, trans_date AS event_dt, client_id, passport, 1::SMALLINT AS event_type
FROM (${passport_hits})
UNION ALL
SELECT trans_id, trans_date, client_id, passport, 2::SMALLINT
FROM (${account_hits})
