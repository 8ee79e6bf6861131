SELECT trans_id, trans_date AS event_dt, passport, fio, phone, entry_dt, expired
FROM (${passport_hits})
